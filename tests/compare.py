"""Result comparison between Spark and DuckDB: multisets of rows with a float tolerance."""

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = (
    "customer_master",
    "event_archive",
    "event_messages",
    "activity_feed",
    "operations_state",
    "alert_state",
    "processed_ledger",
    "segment_centroids",
)


def duckdb_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    """A total order in which floats that differ only by rounding noise sort together."""
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if isinstance(v, float):
        return (1, f"{v:.3e}")
    return (0, repr(v))


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def same_rows(got, expected, rel=1e-9) -> bool:
    if len(got) != len(expected):
        return False
    if Counter(got) == Counter(expected):
        return True
    return all(_close(a, b, rel) for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)))


def diff(spark_df, con, sql):
    """None when both give the same rows (floats within a relative 1e-9), else a description."""
    names, expected = duck_rows(con, sql)
    if [c.lower() for c in spark_df.columns] != [n.lower() for n in names]:
        return f"columns differ: spark {spark_df.columns} sql {names}"
    got = spark_rows(spark_df)
    if same_rows(got, expected):
        return None
    cg, ce = Counter(got), Counter(expected)
    extra = list((cg - ce).elements())[:3]
    missing = list((ce - cg).elements())[:3]
    return f"rows differ: spark {len(got)} sql {len(expected)}; only spark {extra}; only sql {missing}"
