"""Failed-payment alerts kept in Spark's state store, so each trigger costs O(batch).

A streaming aggregate keyed by event_id reads the applied events (the `events/` output of
:class:`ApplyOnce`) and the ids of the saved alerts (seed rows, written once). A trigger
emits an alert for each failed payment it brings whose id has no saved alert; a saved
alert stays as it is, resolved flag included. The native `dropDuplicates` on event_id in
front of the aggregate (over failed payments only) keeps a replayed apply trigger, which
rewrites its event files under new names, from alerting twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from .. import schema as S
from ..operators import operations
from ..sources import files
from .change_log import ChangeLog
from .summaries import EVENTS_WITH_BATCH

SEED = StructType([StructField("event_id", StringType()), StructField("saved", BooleanType())])


class AlertStream:
    """The alert query over an :class:`ApplyOnce` folder."""

    def __init__(self, root: str, start_alerts: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.seed_path = f"{self.root}/alert_seed"
        self.start_alerts = start_alerts
        self.log = ChangeLog(f"{self.root}/alerts", "batch", S.ALERT)

    def seed(self, spark: SparkSession) -> None:
        """Write the saved alert ids once per job folder (an empty seed without saved alerts)."""
        if files.exists(spark, f"{self.seed_path}/{files.COMMIT_MARKER}"):
            return
        saved = self.start_alerts if self.start_alerts is not None else spark.createDataFrame([], S.ALERT)
        saved.select("event_id", F.lit(True).alias("saved")).write.mode("overwrite").parquet(self.seed_path)
        files.mark_committed(spark, self.seed_path)

    def _alerts_batch(self, batch: DataFrame, trigger: int) -> None:
        new = batch.where(F.col("_alert").isNotNull() & ~F.coalesce(F.col("_saved"), F.lit(False)))
        self.log.write(new.select("_alert.*"), trigger)

    def start(self, spark: SparkSession, checkpoint: str, available_now: bool = True,
              interval: str | None = None) -> StreamingQuery:
        self.seed(spark)
        events_path = f"{self.root}/events"
        files.make_dirs(spark, events_path)
        events = spark.readStream.schema(EVENTS_WITH_BATCH).option("ignoreMissingFiles", "true").parquet(events_path)
        # Failed payments are picked before deduplicating, so the state holds only their ids.
        alerts = operations.billing_alerts(events).dropDuplicates(["event_id"]).select(
            "event_id", F.struct(*S.ALERT_COLUMNS).alias("alert"), F.lit(None).cast("boolean").alias("saved")
        )
        seeds = spark.readStream.schema(SEED).parquet(self.seed_path).select(
            "event_id", F.lit(None).cast(StructType(S.ALERT.fields)).alias("alert"), "saved"
        )
        keyed = alerts.unionByName(seeds).groupBy("event_id").agg(
            F.max("alert").alias("_alert"), F.max("saved").alias("_saved")
        )
        writer = keyed.writeStream.outputMode("update").foreachBatch(self._alerts_batch).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()

    def table(self, spark: SparkSession) -> DataFrame:
        """Saved alerts plus every alert the query emitted."""
        return self.log.rows(spark, self.start_alerts)
