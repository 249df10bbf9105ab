"""First arrivals for all time at a cost per trigger that does not grow with history.

Two streaming queries share a stage folder:

1. The stage query writes each micro-batch's first arrivals (lowest seq per event id
   inside the batch) under `stage/stage_batch=N/`.
2. The apply query reads the stage folder as a file stream and runs Spark's native
   `dropDuplicates(["event_id"])`, whose state store remembers every id ever seen at
   O(batch) cost per trigger (RocksDB on a cluster). Within one trigger that operator
   keeps an arbitrary copy of an id, which matters when the trigger spans several stage
   batches holding the same id; so each new id is resolved again against the stage
   batches the trigger can have drawn from (from the highest stage batch of the previous
   trigger to the highest of this one) and the lowest seq wins.

Ids applied before the job started are written as seed rows into `stage/stage_batch=-1/`
with the lowest possible seq: they enter the state store first, always win the
resolution, and are then dropped, so their later deliveries are never applied.
Everything downstream of the new events is :class:`ApplyOnce`'s `apply`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from .. import schema as S
from ..operators import dedup
from ..sources import files
from .apply_once import ApplyOnce
from .change_log import ChangeLog

SEED_SEQ = -(2**63)

STAGED = StructType(S.EVENT.fields + [StructField("seed", BooleanType()), StructField("stage_batch", LongType())])


class StagedFirstArrivals:
    """Stage and apply queries feeding an :class:`ApplyOnce` sink with each event's first arrival."""

    def __init__(self, root: str, sink: ApplyOnce, start_ledger: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.stage_root = f"{self.root}/stage"
        self.sink = sink
        self.start_ledger = start_ledger
        self.stages = ChangeLog(self.stage_root, "stage_batch", STAGED)
        self.triggers = ChangeLog(f"{self.root}/triggers", "trigger", StructType([StructField("high", LongType())]))

    # -- stage -------------------------------------------------------------------------

    def _write_stage(self, df: DataFrame, stage_batch: int) -> None:
        self.stages.write(df.select(*S.EVENT_COLUMNS, "seed"), stage_batch)

    def seed(self, spark: SparkSession) -> None:
        """Write the ids applied before the job as seed rows, once per job folder."""
        seeded = files.exists(spark, f"{self.stage_root}/stage_batch=-1/{files.COMMIT_MARKER}")
        if self.start_ledger is None or seeded or files.committed_versions(spark, f"{self.root}/triggers", "trigger"):
            return
        seeds = self.start_ledger.select(
            F.lit(SEED_SEQ).cast("bigint").alias("seq"),
            "event_id",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.EVENT.fields if f.name not in ("seq", "event_id")],
            F.lit(True).alias("seed"),
        )
        self._write_stage(seeds, -1)

    def stage_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch target of the stage query."""
        first = dedup.first_arrivals(batch.select(*S.EVENT_COLUMNS)).withColumn("seed", F.lit(False))
        self._write_stage(first, batch_id)

    def start_stage(self, events: DataFrame, checkpoint: str, available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
        self.seed(events.sparkSession)
        writer = events.writeStream.foreachBatch(self.stage_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()

    # -- apply -------------------------------------------------------------------------

    def _previous_high(self, spark: SparkSession, trigger: int) -> int:
        """The highest stage batch the previous trigger drew from (-1 before the first).

        Trigger ids are consecutive, so the previous trigger's marker is read directly;
        a listing is needed only if it is missing.
        """
        path = f"{self.root}/triggers"
        previous = f"{path}/trigger={trigger - 1}"
        if trigger > 0 and files.exists(spark, f"{previous}/{files.COMMIT_MARKER}"):
            return spark.read.parquet(previous).first()["high"]
        done = [t for t in files.committed_versions(spark, path, "trigger") if t < trigger]
        if not done:
            return -1
        return spark.read.parquet(f"{path}/trigger={done[-1]}").first()["high"]

    def _committed_stages(self, spark: SparkSession, low: int, high: int) -> list[int]:
        """Committed stage batches in [low, high], by checking their markers one by one."""
        return [
            b for b in range(low, high + 1)
            if files.exists(spark, f"{self.stage_root}/stage_batch={b}/{files.COMMIT_MARKER}")
        ]

    def apply_trigger(self, picked: DataFrame, trigger: int) -> None:
        """foreachBatch target of the apply query: resolve new ids to first arrivals, then apply.

        The trigger's rows are kept for the few actions below, so the stateful operator
        runs once per trigger.
        """
        spark = picked.sparkSession
        picked = picked.persist()
        try:
            self._apply(spark, picked, trigger)
        finally:
            picked.unpersist()

    def _apply(self, spark: SparkSession, picked: DataFrame, trigger: int) -> None:
        low = self._previous_high(spark, trigger)
        high = picked.agg(F.max("stage_batch")).first()[0]
        high = low if high is None else max(int(high), low)
        stages = self._committed_stages(spark, low, high)
        if len(stages) <= 1:
            # One stage batch holds each id once, so the operator's pick is the first arrival.
            applied = picked.where(~F.col("seed")).select(*S.EVENT_COLUMNS)
        else:
            ids = picked.select("event_id")
            candidates = (
                spark.read.schema(STAGED).option("basePath", self.stage_root)
                .parquet(*[f"{self.stage_root}/stage_batch={b}" for b in stages])
                .join(ids, "event_id", "left_semi")
            )
            applied = dedup.first_arrivals(candidates).where(~F.col("seed")).select(*S.EVENT_COLUMNS)
        self.sink.apply(applied, trigger)
        self.triggers.write(spark.range(1).select(F.lit(high).cast("bigint").alias("high")), trigger)

    def forget_applied(self, spark: SparkSession) -> None:
        """Remove the staged events that this object wrote and that every query has read.

        All queries must have read to the end. The last trigger and the highest stage batch
        it drew from stay, as the next trigger resolves its events from there on.
        """
        done = files.committed_versions(spark, f"{self.root}/triggers", "trigger")
        if done:
            self.stages.forget_before(spark, self._previous_high(spark, done[-1] + 1))
            self.triggers.forget_before(spark, done[-1])
            self.sink.event_log.forget_before(spark, done[-1])

    def start_apply(self, spark: SparkSession, checkpoint: str, available_now: bool = True,
                    interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        files.make_dirs(spark, self.stage_root)  # the stage query may not have written yet
        # A replayed stage batch is rewritten whole under new file names; files of the
        # first attempt may vanish while listed, and the rewrite brings the same rows back.
        reader = spark.readStream.schema(STAGED).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        staged = reader.parquet(self.stage_root).dropDuplicates(["event_id"])
        writer = staged.writeStream.foreachBatch(self.apply_trigger).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()
