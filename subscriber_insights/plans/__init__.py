"""Whole jobs (`jobs`), jobs over a table folder (`table_jobs`) and reference SQL.

The `sql/` folder holds, per report, a SQL statement over the input tables (by their
table names) that states what the report returns; tests run it in DuckDB and
compare it with the Spark result.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement named `name` (a file `sql/<name>.sql`)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
