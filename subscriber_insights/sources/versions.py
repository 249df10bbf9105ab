"""Tables made of parts, switched from one version to the next at once.

A version is a small JSON file that names the folders holding each table's rows. Writers add
folders first and the version file last, so readers see a change wholly or not at all, also
after a crash, and a small change needs no rewrite of what is stored.
"""

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files

#: Parts of one size that are merged into one of the next size.
MERGED_AT_ONCE = 10


class Versions:
    """The versions under `<root>/_versions`; each maps names to anything JSON can hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest whole version, or -1 and nothing.

        A file that a crashed writer left unfinished is passed over.
        """
        for name in sorted(files.names(self.spark, f"{self.root}/_versions"), reverse=True):
            try:
                return int(name.split(".")[0]), json.loads(files.read_text(self.spark, f"{self.root}/_versions/{name}"))
            except ValueError:
                continue
        return -1, {}

    def commit(self, content: dict, after: int) -> int:
        """Make `content` the version that follows number `after`; fails if another writer was faster."""
        newest, _ = self.latest()
        if newest != after:
            raise RuntimeError(f"{self.root} is at version {newest}, not at {after}")
        numbers = [int(x.split(".")[0]) for x in files.names(self.spark, f"{self.root}/_versions")]
        number = max(numbers, default=-1) + 1
        files.create_text(self.spark, self._path(number), json.dumps(content))
        return number


class PartedTables(Versions):
    """Tables whose versions list their parts: folders under `root`, or elsewhere for the first ones."""

    def read(self, name: str, schema) -> DataFrame:
        """The table's current rows; empty if it has no part."""
        parts = self.latest()[1].get(name, [])
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def write_part(self, name: str, rows: DataFrame, size: int = 0) -> str:
        """Write rows as a new part, which counts from the next version that lists it."""
        path = f"{self.root}/{name}/size-{size}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return path

    def with_part(self, parts: list[str], name: str, rows: DataFrame, schema) -> list[str]:
        """`parts` and a new one for `rows`.

        Ten parts of one size are merged into one of the next, so their number grows with the
        logarithm of the runs, and a row is rewritten once for each size.
        """
        parts, size = [*parts, self.write_part(name, rows)], 0
        while len(same := [x for x in parts if f"/{name}/size-{size}-" in x]) >= MERGED_AT_ONCE:
            size += 1
            merged = self.write_part(name, self.spark.read.schema(schema).parquet(*same), size)
            parts = [x for x in parts if x not in same] + [merged]
        return parts

    def remove(self, unwanted: dict[str, tuple]) -> dict[str, int]:
        """Remove rows from several tables in one version, and return how many went from each.

        `unwanted` maps a table's name to its schema and the condition of the rows to remove.
        Only parts that hold such a row are written anew. The old ones stay in storage, passed
        over by readers, until its retention rule takes them.
        """
        version, tables = self.latest()
        removed, changed = {}, {}
        for name, (schema, condition) in unwanted.items():
            goes, removed[name], parts = F.coalesce(condition, F.lit(False)), 0, []
            for part in tables.get(name, []):
                rows = self.spark.read.schema(schema).parquet(part)
                if count := rows.where(goes).count():
                    size = re.search(rf"/{name}/size-(\d+)-[^/]+$", part)
                    part = self.write_part(name, rows.where(~goes), int(size[1]) if size else 0)
                    removed[name] += count
                parts.append(part)
            changed[name] = parts
        if any(removed.values()):
            self.commit(tables | changed, after=version)
        return removed
