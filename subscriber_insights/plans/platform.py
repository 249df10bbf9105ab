"""The whole platform in one run: from the activity feed to events, state, insights and segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import day_parts
from ..operators import envelope, segmentation
from ..sources import sinks, tables
from . import jobs


def in_arrival_order(events: DataFrame, order: list[str]) -> DataFrame:
    """Add `seq`, which rises with `order`; gaps are possible, and no task holds more than its range.

    Rows are sorted by range, and a row's number within its task follows the task's number.
    """
    placed = events.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select(F.monotonically_increasing_id().alias("seq"), "*")


def run_platform(
    spark: SparkSession,
    activity: DataFrame,
    master: DataFrame,
    centres: list[tuple[int, list[float]]],
    root: str,
    serving: jobs.Serving,
    as_of: datetime | None = None,
    brokers: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run every part once from an empty start and return each customer's summary and segment.

    `root` must be a new folder. It receives `quarantine/` (activity that gives no valid event,
    with the reason), `archive/` (every event by UTC day), `published/` (events keyed by customer,
    unless they go to a topic), `state/` (summaries, alerts and processed ids as one version),
    `insights/` and `segments/`. The serving tables are published for the overview.

    Events arrive in the order of event_time, then source key. A repeated activity row gives
    the same event id again: it counts once in summaries and alerts, and each time in the
    archive, the insights and the segments.
    """
    as_of = as_of or jobs.run_timestamp()
    customers = tables.load_customers(master).where("customer_id >= 1")
    envelope.unbuildable_activity(activity, customers).write.parquet(f"{root}/quarantine")
    built = envelope.build_events(envelope.enrich_activity(activity, customers))
    arrived = in_arrival_order(built, ["event_time", "source_key"]).select(*S.EVENT_COLUMNS, *day_parts(F.col("event_time")))
    arrived.write.partitionBy("year", "month", "day").parquet(f"{root}/archive")
    stored = spark.read.schema(S.ARCHIVE).parquet(f"{root}/archive")
    history = tables.envelope_only(stored)

    sinks.write_messages(envelope.publish_events(history), brokers, topic, path=f"{root}/published")

    store = jobs.state_store(spark, f"{root}/state")
    summaries = jobs.apply_new_events(history, store, as_of)
    serving.publish(summaries, "customer_operations")
    serving.publish(store.read("alerts", S.ALERT), "billing_alerts")

    jobs.batch_insights(spark, history, f"{root}/insights", serving)

    assigned = segmentation.assign_segments(segmentation.customer_features(history), centres)
    sinks.write_snapshot(segmentation.segment_scores(assigned, as_of), f"{root}/segments")
    segments = spark.read.parquet(f"{root}/segments")
    serving.publish(segments, "customer_segment_scores")
    return summaries.join(segments.select("customer_id", "segment"), "customer_id").select(*S.OPERATIONS_COLUMNS, "segment")
