"""Writers: result snapshots, serving tables and versioned keyed tables.

Snapshots and serving tables are replaced whole. Keyed state that a later run folds
into (summaries, alerts, ledgers) is never overwritten in place: each run or
micro-batch writes a new version folder and readers take the newest complete one,
so a plan never overwrites a path it reads and a failed write leaves the previous
version intact.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

log = logging.getLogger(__name__)


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace a Parquet result snapshot whole (never the union of two runs)."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def publish_table(
    df: DataFrame,
    table: str,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    location: str | None = None,
) -> None:
    """Replace a serving table whole, creating it if absent.

    With `jdbc_url` the table lives in a relational database (written over JDBC, with
    `truncate` so the table definition and grants survive). With `location` it is a
    Parquet folder replaced whole; with neither, a table of the session catalog.
    """
    if jdbc_url:
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(jdbc_url, table, properties=properties or {})
        )
    elif location:
        df.write.mode("overwrite").parquet(location)
    else:
        df.write.mode("overwrite").format("parquet").saveAsTable(table)


def _in_database(spark: SparkSession, table: str, jdbc_url: str, properties: dict) -> bool:
    """Whether the database's catalog lists `table`, given with or without its schema."""
    *schema, name = table.split(".")
    listed = spark.read.jdbc(jdbc_url, "information_schema.tables", properties=properties)
    found = listed.where(F.lower("table_name") == name.lower())
    if schema:
        found = found.where(F.lower("table_schema") == schema[-1].lower())
    return not found.isEmpty()


def find_serving_table(
    spark: SparkSession,
    table: str,
    schema=None,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    location: str | None = None,
) -> DataFrame | None:
    """A serving table, or None when it was never published; a failed login or connection is raised."""
    if jdbc_url:
        properties = properties or {}
        return spark.read.jdbc(jdbc_url, table, properties=properties) if _in_database(spark, table, jdbc_url, properties) else None
    if location is not None:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(location) if path_exists(spark, location) else None
    return spark.table(table) if spark.catalog.tableExists(table) else None


def read_serving_table(spark: SparkSession, table: str, schema, **where) -> DataFrame:
    """A serving table, or a typed empty table (with a logged notice) when it was never published.

    `where` is as for `find_serving_table`.
    """
    found = find_serving_table(spark, table, schema, **where)
    if found is not None:
        return found
    if schema is None:
        raise ValueError(f"serving table {table} is missing and no default schema was given")
    log.warning("serving table %s is missing; using an empty one", table)
    return spark.createDataFrame([], schema)


def ordered_by_key(messages: DataFrame) -> DataFrame:
    """Messages (seq, key, value) as topic records, each key in one partition and in arrival order."""
    seq = F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value"))
    ordered = messages.repartition("key").sortWithinPartitions("key", "seq")
    return ordered.select("key", "value", F.array(seq).alias("headers"))


def write_messages(
    messages: DataFrame,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
) -> None:
    """Write keyed messages (key, value) to a Kafka topic, or as Parquet under `path`.

    A topic keeps a key's messages in one partition, so one task sends each key, in `seq`
    order and with an idempotent producer, and `seq` travels as a header.
    """
    if bootstrap_servers:
        (
            ordered_by_key(messages)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("topic", topic)
            .save()
        )
        return
    messages.write.mode("overwrite").parquet(path)
