"""Streaming jobs: each takes a streaming DataFrame and returns the started query.

Every job keeps its progress in `checkpoint`, so stopping and restarting it resumes
where the last committed micro-batch ended; sinks are either Spark's exactly-once
file sink or `foreachBatch` writers that overwrite per batch id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions.columns import day_parts
from ..operators import insights, validation
from ..plans.jobs import Serving, ingest, run_timestamp
from ..session import keep_state_on_disk
from ..sources import files, sinks
from ..sources.serving_database import ServingDatabase
from .apply_once import ApplyOnce
from .staged import StagedFirstArrivals
from .alert_stream import AlertStream
from .summaries import SummaryStream


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_first_arrivals(
    events: DataFrame, staged: StagedFirstArrivals, checkpoint_root: str, available_now: bool = True,
    interval: str | None = None, max_files_per_trigger: int | None = None, summary: SummaryStream | None = None,
    alerts: AlertStream | None = None,
) -> list[StreamingQuery]:
    """Run the stage and apply queries of :class:`StagedFirstArrivals`, and optionally the
    summary query of :class:`SummaryStream` and the alert query of :class:`AlertStream`
    over the applied events.

    With `available_now`, each query drains the available input before the next starts,
    and all have ended on return; otherwise all keep running.
    """
    spark = events.sparkSession
    keep_state_on_disk(spark)
    started = [staged.start_stage(events, f"{checkpoint_root}/stage", available_now, interval)]
    if available_now:
        _drain(started[-1])
    started.append(staged.start_apply(spark, f"{checkpoint_root}/apply", available_now, interval, max_files_per_trigger))
    if available_now:
        _drain(started[-1])
    for name, follower in (("summary", summary), ("alerts", alerts)):
        if follower is not None:
            started.append(follower.start(spark, f"{checkpoint_root}/{name}", available_now, interval))
            if available_now:
                _drain(started[-1])
    return started


class Operations:
    """The whole operations job over a stream of deliveries, resuming from saved tables.

    Four queries share `root`: two find each event's first arrival, one keeps the customer
    summaries and one the failed-payment alerts. Starting again with the same `root` resumes
    where the job stopped.
    """

    def __init__(
        self, root: str, start_operations: DataFrame | None = None, start_alerts: DataFrame | None = None,
        start_ledger: DataFrame | None = None,
    ):
        self.root = root
        self.summary, self.alerts = SummaryStream(root, start_operations), AlertStream(root, start_alerts)
        self.applied = ApplyOnce(root, start_ledger)
        self.staged = StagedFirstArrivals(root, self.applied, start_ledger)

    def run(
        self, events: DataFrame, available_now: bool = True, interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> list[StreamingQuery]:
        """Read all that is available and stop, or keep running."""
        return run_first_arrivals(
            events, self.staged, f"{self.root}/_checkpoint", available_now, interval, max_files_per_trigger,
            self.summary, self.alerts,
        )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            "customer_operations": self.summary.table(spark),
            "billing_alerts": self.alerts.table(spark),
            "processed_events": self.applied.ledger(spark),
        }

    def compact(self, spark: SparkSession, target_bytes: int = 256 * 1024 * 1024) -> DataFrame:
        """Merge the tables' folders into few files and remove events that every query has read.

        To be called after `run` has read to the end. Only folders written through this object are
        removed. Readers see each table wholly old or wholly new, as a merged folder counts
        once its marker is written. Returns rows and files of each table, before and after.
        """
        logs = {
            "customer_operations": (self.summary.log, None),
            "billing_alerts": (self.alerts.log, self.alerts.start_alerts),
            "processed_events": (self.applied.ledger_log, self.applied.start_ledger),
        }
        before = {name: len(files.data_files(spark, log.path)) for name, (log, _) in logs.items()}
        for log, start in logs.values():
            log.merge(spark, target_bytes, start)
        self.staged.forget_applied(spark)
        rows = [
            (name, table.count(), before[name], len(files.data_files(spark, logs[name][0].path)))
            for name, table in self.tables(spark).items()
        ]
        return spark.createDataFrame(rows, "table_name string, stored_rows bigint, files_before bigint, files_after bigint")

    def keep_running(self, events: DataFrame, interval: str, compact_after: float = 3600, rounds: int | None = None) -> None:
        """Run until stopped (or for some rounds); every `compact_after` seconds, read to the end and compact."""
        while rounds is None or rounds > 0:
            events.sparkSession.streams.resetTerminated()  # else queries that ended earlier end the wait at once
            queries = self.run(events, available_now=False, interval=interval)
            events.sparkSession.streams.awaitAnyTermination(compact_after)
            for query in queries:
                query.stop()
            self.run(events)
            self.compact(events.sparkSession)
            rounds = None if rounds is None else rounds - 1


def run_operations(
    events: DataFrame, root: str, start_operations: DataFrame | None = None, start_alerts: DataFrame | None = None,
    start_ledger: DataFrame | None = None, available_now: bool = True, interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[SummaryStream, AlertStream, list[StreamingQuery]]:
    """Run :class:`Operations` once; return the summary and alert tables' readers and the queries."""
    job = Operations(root, start_operations, start_alerts, start_ledger)
    return job.summary, job.alerts, job.run(events, available_now, interval, max_files_per_trigger)


def archive_events(
    events: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every delivery, duplicates included, under `year=/month=/day=` of its UTC event date.

    The file sink commits each micro-batch atomically in its metadata log, so a restart
    neither loses nor repeats a batch; late events land in the day they happened.
    """
    out = events.select(*S.EVENT_COLUMNS, *day_parts(F.col("event_time")))
    writer = (
        out.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month", "day")
        .outputMode("append")
    )
    if fmt == "json":
        writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return _trigger(writer, available_now, interval).start()


def append_raw_events(
    messages: DataFrame,
    checkpoint: str,
    jdbc_url: str | None = None,
    table: str = "telecom_events",
    properties: dict | None = None,
    path: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every raw message unparsed as (seq, key, value) to a keyless raw table.

    Over JDBC the table is created on first write and each micro-batch is appended (at
    least once: a batch replayed after a failure appends again). Without a database the
    table is Parquet under `path`, one folder per batch id, so a replay replaces its batch.
    """
    raw = messages.select("seq", F.col("msg_key").alias("key"), F.col("body").alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if jdbc_url:
            batch.write.mode("append").jdbc(jdbc_url, table, properties=properties or {})
        else:
            batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def operations_to_database(
    events: DataFrame, database: ServingDatabase, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep summaries, alerts and processed ids current in the serving database.

    A micro-batch that is repeated after a stop finds its event ids there and changes nothing.
    """
    database.create_tables()

    def apply(batch: DataFrame, batch_id: int) -> None:
        database.apply(batch, run_timestamp())

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def decode_stream(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Decode each object body into the envelope without validation (file sink, exactly once)."""
    writer = (
        validation.decode_messages(messages)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def ingest_stream(
    messages: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Validate and normalise messages as they arrive.

    Accepted events go to `published/batch=N` range-laid out by (key, seq); rejects with seq,
    body and reason to `quarantine/batch=N`. Both are overwritten when a batch is
    replayed, so each message lands once in exactly one of them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, f"{root}/published/batch={batch_id}", f"{root}/quarantine/batch={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def run_ingest(
    messages: DataFrame, root: str, available_now: bool = True, interval: str | None = None
) -> list[StreamingQuery]:
    """The whole intake of raw messages: published events, daily archive, quarantine and raw table.

    Three queries read the same messages, each with its own checkpoint and its own way of
    writing a batch once, so after a stop each goes on where it ended. They apply the same
    checks, so a message is either published and archived or quarantined. Everything is under
    `root`: `published/`, `archive/`, `quarantine/` and `raw/`.
    """
    checkpoint = lambda name: f"{root}/_checkpoint/{name}"
    events = validation.ingest_events(messages).drop("key")
    started = [
        ingest_stream(messages, root, checkpoint("ingest"), available_now, interval),
        archive_events(events, f"{root}/archive", checkpoint("archive"), available_now=available_now, interval=interval),
        append_raw_events(messages, checkpoint("raw"), path=f"{root}/raw", available_now=available_now, interval=interval),
    ]
    if available_now:
        for query in started:
            _drain(query)
    return started


def refresh_insights(
    events: DataFrame,
    snapshot_root: str,
    serving: Serving,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    on_refresh=None,
) -> StreamingQuery:
    """Keep the three insights current and republish them after every trigger.

    One streaming aggregate keyed by (event_type, internet_service) carries everything
    the three insights need; its state is a few dozen rows whatever the history size.
    In complete mode each trigger sees the whole aggregate, derives the insights and
    overwrites the snapshots and serving tables, so reruns and restarts give the same result.
    """
    parts = insights.insight_parts(events)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            results = insights.insights_from_parts(batch)
            for name, df in results.items():
                path = f"{snapshot_root}/{name}"
                sinks.write_snapshot(df, path, partitions=1)
                serving.publish(spark.read.parquet(path), f"analytics_{name}")
            if on_refresh is not None:
                on_refresh(batch_id)
        finally:
            batch.unpersist()

    writer = parts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def watermarked_dedup(
    events: DataFrame, path: str, checkpoint: str, allowance: str = "2 days", available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Opt-in deduplication with bounded state.

    Repeats of an event id are dropped while they come within `allowance` of the
    stream's event-time watermark; state for an id expires after that, so a repeat
    later than the allowance passes again, and events older than the watermark are
    dropped as too late. Use `run_first_arrivals` when every repeat must go.
    """
    deduped = events.withWatermark("event_time", allowance).dropDuplicatesWithinWatermark(["event_id"])
    writer = deduped.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
