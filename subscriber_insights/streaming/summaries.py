"""Per-customer summaries kept in Spark's state store, so each trigger costs O(batch).

A streaming aggregate keyed by customer_id reads the applied events (the `events/` output
of :class:`ApplyOnce`) and emits, per trigger, the rows of the customers it changed
(update mode); the summary table is their upsert by customer_id. Every ordered value is
a `max_by` on seq, which does not depend on the order files are read in.

Saved summaries enter as seed rows with the lowest seq, weighted by their counts: new
events add to the counts and win every "latest" field, and a customer with no new event
keeps the saved row unchanged, which is exactly the fold of new events into saved rows.
A replayed apply trigger rewrites its event files under new names; the native
`dropDuplicates` on event_id in front of the aggregate keeps them from counting twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .. import schema as S
from ..functions.columns import is_failed_payment, whole_units
from ..sources import files
from .change_log import ChangeLog

SEED_SEQ = -(2**63)

# One row of summary input: an applied event, or a saved summary as a weighted seed.
SUMMARY_INPUT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("seq", LongType()),
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("status", StringType()),
        StructField("amount", DoubleType()),
        StructField("events", LongType()),
        StructField("failed", LongType()),
        StructField("last_failed", BooleanType()),
        StructField("seed_level", StringType()),
    ]
)

#: A changed summary and the highest seq counted in it.
CHANGED = StructType([*S.OPERATIONS.fields, StructField("last_seq", LongType())])

EVENTS_WITH_BATCH = StructType(S.EVENT.fields + [StructField("batch", LongType())])


def event_rows(events: DataFrame) -> DataFrame:
    failed = is_failed_payment(F.col("event_type"), F.col("payload.status"))
    return events.select(
        "event_id", "customer_id", "seq", "event_time", "event_type",
        F.col("payload.status").alias("status"), F.col("payload.amount").alias("amount"),
        F.lit(1).cast("bigint").alias("events"), failed.cast("bigint").alias("failed"),
        failed.alias("last_failed"), F.lit(None).cast("string").alias("seed_level"),
    )


def seed_rows(saved: DataFrame) -> DataFrame:
    return saved.select(
        F.concat(F.lit("saved-summary:"), F.col("customer_id").cast("string")).alias("event_id"),
        "customer_id", F.lit(SEED_SEQ).cast("bigint").alias("seq"), F.col("last_event_time").alias("event_time"),
        F.col("last_event_type").alias("event_type"), F.col("payment_status").alias("status"),
        F.col("payment_amount").cast("double").alias("amount"),
        F.col("events_processed").cast("bigint").alias("events"), F.col("failed_payments").cast("bigint").alias("failed"),
        F.lit(None).cast("boolean").alias("last_failed"), F.col("alert_level").alias("seed_level"),
    )


def fold(rows: DataFrame) -> DataFrame:
    """Summaries from summary-input rows (works on batch and streaming DataFrames alike), with
    `last_seq`, the highest seq counted for the customer."""
    seq = F.col("seq")
    agg = rows.groupBy("customer_id").agg(
        F.max_by(F.struct("event_time", "event_type", "last_failed"), seq).alias("_last"),
        F.max_by("status", F.when(F.col("status").isNotNull(), seq)).alias("payment_status"),
        F.max_by("amount", F.when(F.col("amount").isNotNull(), seq)).alias("_amount"),
        F.sum("events").alias("events_processed"),
        F.sum("failed").alias("_failed"),
        F.max(F.col("seed_level").isNull()).alias("_has_new"),
        F.max("seed_level").alias("_seed_level"),
        F.max("seq").alias("last_seq"),
    )
    level = (
        F.when(~F.col("_has_new"), F.col("_seed_level"))
        .when((F.col("_failed") >= 2) | F.coalesce(F.col("_last.last_failed"), F.lit(False)), F.lit("high"))
        .otherwise(F.lit("normal"))
    )
    return agg.select(
        "customer_id",
        F.col("_last.event_time").alias("last_event_time"),
        F.col("_last.event_type").alias("last_event_type"),
        "payment_status",
        whole_units(F.col("_amount")).alias("payment_amount"),
        F.col("_failed").cast("int").alias("failed_payments"),
        level.alias("alert_level"),
        F.col("events_processed").cast("bigint"),
        "last_seq",
    )


class SummaryStream:
    """The summary query over an :class:`ApplyOnce` folder."""

    def __init__(self, root: str, start_operations: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.seed_path = f"{self.root}/summary_seed"
        self.start_operations = start_operations
        self.log = ChangeLog(f"{self.root}/changes", "trigger", CHANGED, key="customer_id")

    def seed(self, spark: SparkSession) -> None:
        """Write the saved summaries as seed rows once per job folder; an empty seed otherwise."""
        if files.exists(spark, f"{self.seed_path}/{files.COMMIT_MARKER}"):
            return
        saved = self.start_operations if self.start_operations is not None else spark.createDataFrame([], S.OPERATIONS)
        seed_rows(saved).write.mode("overwrite").parquet(self.seed_path)
        files.mark_committed(spark, self.seed_path)

    def _changes_batch(self, batch: DataFrame, trigger: int) -> None:
        self.log.write(batch, trigger)

    def start(self, spark: SparkSession, checkpoint: str, available_now: bool = True,
              interval: str | None = None) -> StreamingQuery:
        self.seed(spark)
        events_path = f"{self.root}/events"
        files.make_dirs(spark, events_path)
        events = (
            spark.readStream.schema(EVENTS_WITH_BATCH).option("ignoreMissingFiles", "true")
            .parquet(events_path).dropDuplicates(["event_id"])
        )
        seeds = spark.readStream.schema(SUMMARY_INPUT).parquet(self.seed_path)
        rows = event_rows(events).unionByName(seeds)
        writer = (
            fold(rows).writeStream.outputMode("update")
            .foreachBatch(self._changes_batch).option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every trigger's changed summaries with the trigger that wrote them, since the last merge."""
        return self.log.changes(spark)

    def feed(self, spark: SparkSession) -> DataFrame:
        """The changed summaries of each batch, for readers that follow the table.

        `last_seq` is the highest seq counted by the end of the batch, the same on all its rows:
        each row is what the customer's summary is over all events up to there. It relies on
        events being read in seq order and on a batch being read whole, as runs that drain
        one query after the other do. Batches that were merged are no longer part of it.
        """
        changes = self.changes(spark).where(F.col("last_seq") > SEED_SEQ)
        last = changes.groupBy("trigger").agg(F.max("last_seq").alias("last_seq"))
        return changes.drop("last_seq").join(last, "trigger").select(
            F.col("trigger").cast("bigint").alias("batch_id"), "last_seq", *S.OPERATIONS_COLUMNS
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """The summary table: each customer's row from the latest trigger that changed it."""
        return self.log.rows(spark).select(*S.OPERATIONS_COLUMNS)
