"""Streaming jobs run over a table folder: each replays a table as a stream, runs the job
to the end of the available input, and returns the job's final table read back.

Checkpoints and outputs go to a fresh run folder under the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..plans.jobs import Serving
from ..session import accept_repeated_json_keys, run_dir, use_utc
from ..sources import tables
from ..sources.archive import DailyArchive
from . import jobs
from .apply_once import ApplyOnce
from .staged import StagedFirstArrivals
from .alert_stream import AlertStream
from .summaries import SummaryStream
from .sources import table_stream


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, tables.table_path(folder, "event_archive"), S.EVENT)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    accept_repeated_json_keys(spark)
    return table_stream(spark, tables.table_path(folder, "event_messages"), S.MESSAGE)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each event id once, for all time: the whole first-arriving delivery."""
    out = run_dir(spark, "dedup_stream")
    sink = ApplyOnce(out, write_ledger=False)
    jobs.run_first_arrivals(_events(spark, folder), StagedFirstArrivals(out, sink), f"{out}/_checkpoint")
    return sink.events(spark)


def alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-payment alerts emitted once per event id as payments arrive."""
    out = run_dir(spark, "alerts_stream")
    sink = ApplyOnce(out, write_ledger=False)
    alerts = AlertStream(out)
    jobs.run_first_arrivals(_events(spark, folder), StagedFirstArrivals(out, sink), f"{out}/_checkpoint", alerts=alerts)
    return alerts.table(spark)


def operations_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer summaries kept current from an empty start; each trigger emits the
    changed customers, and the table is their upsert."""
    out = run_dir(spark, "operations_stream")
    sink = ApplyOnce(out, write_ledger=False)
    summary = SummaryStream(out)
    jobs.run_first_arrivals(_events(spark, folder), StagedFirstArrivals(out, sink), f"{out}/_checkpoint", summary=summary)
    return summary.table(spark)


def run_operations(spark: SparkSession, folder: str) -> DataFrame:
    """The operations job resuming from saved summaries, alerts and ledger."""
    saved = lambda read, table: read(spark, tables.table_path(folder, table))
    summary, _, _ = jobs.run_operations(
        _events(spark, folder), run_dir(spark, "run_operations"),
        saved(tables.read_operations, "operations_state"), saved(tables.read_alerts, "alert_state"),
        saved(tables.read_ledger, "processed_ledger"),
    )
    return summary.table(spark)


def operations_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the streaming summary: per batch, the customers it changed."""
    job = jobs.Operations(run_dir(spark, "operations_changes"))
    job.run(_events(spark, folder))
    return job.summary.feed(spark)


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole intake of raw messages; returns the archive it wrote."""
    out = run_dir(spark, "run_ingest")
    jobs.run_ingest(_messages(spark, folder), out)
    return tables.read_history(spark, f"{out}/archive").select(*S.EVENT_COLUMNS, "year", "month", "day")


def archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event stream archived in daily UTC folders, read back with its date parts."""
    out = run_dir(spark, "archive_events")
    _finish(jobs.archive_events(_events(spark, folder), f"{out}/archive", f"{out}/_checkpoint"))
    archived = tables.read_history(spark, f"{out}/archive")
    return archived.select(*S.EVENT_COLUMNS, "year", "month", "day")


def archive_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events, files and bytes of each day of the archived event stream."""
    out = run_dir(spark, "archive_partition_report")
    _finish(jobs.archive_events(_events(spark, folder), f"{out}/archive", f"{out}/_checkpoint"))
    return DailyArchive(spark, f"{out}/archive").report()


def append_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages appended unparsed to the raw events table (Parquet without a database)."""
    out = run_dir(spark, "append_raw_events")
    _finish(jobs.append_raw_events(_messages(spark, folder), f"{out}/_checkpoint", path=f"{out}/telecom_events"))
    return spark.read.schema(S.RAW_EVENTS).parquet(f"{out}/telecom_events").select("seq", "key", "value")


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages decoded into the envelope as they arrive, from the earliest one."""
    out = run_dir(spark, "read_event_stream")
    _finish(jobs.decode_stream(_messages(spark, folder), f"{out}/decoded", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/decoded")


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages published as they arrive; rejects go to the quarantine folder."""
    out = run_dir(spark, "ingest_stream")
    _finish(jobs.ingest_stream(_messages(spark, folder), out, f"{out}/_checkpoint"))
    published = spark.read.option("basePath", f"{out}/published").parquet(f"{out}/published")
    return published.select("seq", "key", *S.EVENT_COLUMNS[1:])


def refresh_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The three insights republished after each trigger, returned as one long table."""
    from ..operators.insights import insight_table

    out = run_dir(spark, "refresh_insights")
    serving = Serving(root=f"{out}/serving")
    _finish(jobs.refresh_insights(_events(spark, folder), f"{out}/snapshots", serving, f"{out}/_checkpoint"))
    snap = f"{out}/snapshots"
    return insight_table(
        spark.read.parquet(f"{snap}/event_volume"),
        spark.read.parquet(f"{snap}/payment_failure_rate"),
        spark.read.parquet(f"{snap}/usage_by_service"),
    )


def watermarked_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplication within a two-day lateness allowance, with expiring state."""
    out = run_dir(spark, "watermarked_dedup")
    _finish(jobs.watermarked_dedup(_events(spark, folder), f"{out}/deduped", f"{out}/_checkpoint"))
    return spark.read.schema(S.EVENT).parquet(f"{out}/deduped")
