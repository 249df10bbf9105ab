"""Readers for the event history, the customer master, raw messages and saved state.

A table folder holds one Parquet dataset per table, named `<table>.parquet`. Every
reader applies the declared schema, so column types never depend on inference and
only the columns a query uses are read from storage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .archive import DailyArchive

PARTITION_COLUMNS = ("year", "month", "day")

log = logging.getLogger(__name__)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, table))


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every archived event as stored, under the declared envelope schema.

    `path` is a Parquet dataset or the root of a daily archive (`year=/month=/day=`
    directories, Parquet or JSON); all partitions under the root are read, compacted days
    from their new files. The daily partition columns stay available for pruning.
    """
    daily = is_daily_archive(spark, path)
    if daily and fmt == "parquet":
        return DailyArchive(spark, path).events()
    schema = S.ARCHIVE if daily else S.EVENT
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return reader.format(fmt).load(path).select(*schema.fieldNames())


def is_daily_archive(spark: SparkSession, path: str) -> bool:
    """Whether `path` is the root of a `year=/month=/day=` archive."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith("year=") for st in fs.listStatus(root))


def envelope_only(events: DataFrame) -> DataFrame:
    """Drop archive partition columns, keeping the envelope and seq."""
    return events.select(*S.EVENT_COLUMNS)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The event_archive table of a table folder."""
    return read_history(spark, table_path(folder, "event_archive"))


def read_customer_master(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.CUSTOMER_MASTER).parquet(path)


def load_customers(master: DataFrame) -> DataFrame:
    """The six used workbook columns under snake-case names, values kept as stored."""
    return master.select(
        F.col("CustomerID").cast("bigint").alias("customer_id"),
        F.col("Tenure").cast("int").alias("tenure"),
        F.col("MonthlyCharges").cast("double").alias("monthly_charges"),
        F.col("ContractType").alias("contract_type"),
        F.col("InternetService").alias("internet_service"),
        F.col("PaymentMethod").alias("payment_method"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.MESSAGE).parquet(path)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ACTIVITY).parquet(path)


def read_operations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.OPERATIONS).parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ALERT).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.LEDGER).parquet(path)


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.CENTROIDS).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset path exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema, what: str) -> DataFrame:
    """A Parquet table, or a typed empty table with a logged notice when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    log.warning("%s is missing at %s; using an empty table", what, path)
    return spark.createDataFrame([], schema)
