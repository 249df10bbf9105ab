"""A keyed table that a stream writes as one folder of changed rows per trigger.

Folders are merged into one from time to time, so that their number doesn't grow with the
number of triggers. The merged folder counts once its marker is written, and replaces all
folders up to its trigger at that moment.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources import files

MERGED = "merged"


class ChangeLog:
    """Changed rows under `<path>/<prefix>=N`; the row with the highest N counts for each `key`.

    Without `key`, all rows count: each of them is written once.
    """

    def __init__(self, path: str, prefix: str, schema: StructType, key: str | None = None):
        self.path, self.prefix, self.schema, self.key = path, prefix, schema, key
        self.written: set[str] = set()

    def _folder(self, number: int, prefix: str | None = None) -> str:
        return f"{self.path}/{prefix or self.prefix}={number}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        files.mark_committed(rows.sparkSession, folder)
        self.written.add(folder)

    def write(self, rows: DataFrame, number: int) -> None:
        """Write a trigger's rows in place of any earlier attempt."""
        self._write(rows, self._folder(number))

    def _parts(self, spark: SparkSession) -> tuple[int, list[int]]:
        """The newest merged number (or -1) and the later triggers."""
        merged = max(files.committed_versions(spark, self.path, MERGED), default=-1)
        return merged, [x for x in files.committed_versions(spark, self.path, self.prefix) if x > merged]

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        numbered = StructType([*self.schema.fields, StructField(self.prefix, LongType())])
        if not folders:
            return spark.createDataFrame([], numbered)
        return spark.read.schema(numbered).option("basePath", self.path).parquet(*folders)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Rows of all triggers that are not merged yet, with the trigger's number."""
        return self._read(spark, [self._folder(x) for x in self._parts(spark)[1]])

    def rows(self, spark: SparkSession, start: DataFrame | None = None) -> DataFrame:
        """The table as it is now; `start` holds its rows from before the stream, if they aren't merged in yet."""
        merged, later = self._parts(spark)
        found = self._read(spark, [self._folder(x) for x in later])
        if merged < 0 and start is not None:
            found = start.select(*self.schema.fieldNames(), F.lit(-1).cast("bigint").alias(self.prefix)).unionByName(found)
        if merged >= 0:
            old = spark.read.schema(self.schema).parquet(self._folder(merged, MERGED))
            found = old.withColumn(self.prefix, F.lit(-1).cast("bigint")).unionByName(found)
        if self.key is None:
            return found.select(*self.schema.fieldNames())
        newest = F.max_by(F.struct(*self.schema.fieldNames()), F.col(self.prefix)).alias("row")
        return found.groupBy(self.key).agg(newest).select("row.*")

    def merge(self, spark: SparkSession, target_bytes: int, start: DataFrame | None = None) -> None:
        """Merge all folders, and `start` the first time, into one with as few files as `target_bytes` allows.

        The stream must be stopped. Folders that this object wrote are then removed; readers
        pass over others that were replaced.
        """
        merged, later = self._parts(spark)
        if not later:
            return
        size = sum(x for _, x in files.data_files(spark, self.path))
        if merged < 0 and start is not None:
            size += files.input_bytes(start)
        rows = self.rows(spark, start).repartition(max(1, ceil(size / target_bytes)))
        self._write(rows, self._folder(later[-1], MERGED))
        self.forget(spark, [self._folder(x) for x in later] + [self._folder(merged, MERGED)])

    def forget(self, spark: SparkSession, folders: list[str]) -> None:
        """Remove those of `folders` that this object wrote."""
        for folder in sorted(self.written.intersection(folders)):
            files.remove_own(spark, folder)
            self.written.remove(folder)

    def forget_before(self, spark: SparkSession, number: int) -> None:
        """Remove the triggers before `number` that this object wrote; nothing may need them any more."""
        done = files.committed_versions(spark, self.path, self.prefix)
        self.forget(spark, [self._folder(x) for x in done if x < number])
