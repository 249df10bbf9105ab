"""Intermediate tables and files in the shared folder, and totals over partitions."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_dropped(spark: SparkSession):
    """Remove the shuffle files of each job as it ends; its result is on shared storage by then."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def small_batches(spark: SparkSession) -> None:
    """Hand Python at most 2,000 rows at once, so that long texts do not fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` as a Parquet table in a fresh shared folder.

    Cuts the lineage: a lost executor costs later steps a read, not a second computation.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    small_batches(spark)
    with _shuffle_files_dropped(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_base(df: DataFrame, part: str, total: str) -> DataFrame:
    """Add `base`: the sum of `total` over all parts before the row's own.

    One number per part reaches the driver and is broadcast back. Parts are tasks, which the
    driver tracks anyway, so the size is bounded by their number and not by the rows.
    """
    rows = sorted(df.groupBy(part).agg(F.sum(total)).collect())
    bases = accumulate((r[1] for r in rows), initial=0)
    table = df.sparkSession.createDataFrame(
        [(r[0], b) for r, b in zip(rows, bases)], f"{part} int, base long"
    )
    return df.join(F.broadcast(table), part)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it; works inside tasks."""
    return fs.FileSystem.from_uri(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of at most `rows`, which bounds what a step holds."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches whose texts, the second column, take `size` bytes at most.

    A longer text comes alone. Many texts at once share more words, so encoding them costs less.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype="i8")
        at = 0
        while at < batch.num_rows:
            most = size + (int(ends[at - 1]) if at else 0)
            stop = max(at + 1, int(np.searchsorted(ends, most, "right")))
            yield batch.slice(at, stop - at)
            at = stop
