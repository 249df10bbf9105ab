"""The whole platform from an empty start, started by its command, against the single jobs."""

import pytest
from compare import same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from subscriber_insights import run_job
from subscriber_insights import schema as S
from subscriber_insights.operators import dedup, envelope, insights, operations, segmentation
from subscriber_insights.plans import jobs, table_jobs
from subscriber_insights.plans.platform import run_platform
from subscriber_insights.sources import tables


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out, path = f"{tmp_path_factory.mktemp('platform')}", lambda name: tables.table_path(sf001, name)
    run_job.run(spark, run_job.parser().parse_args([
        "platform", "--activity", path("activity_feed"), "--customers", path("customer_master"),
        "--centres", path("segment_centroids"), "--output", f"{out}/run", "--serving", f"{out}/serving",
    ]))
    return out


@pytest.fixture(scope="module")
def arrived(spark, sf001):
    """The events with their arrival order worked out by one window."""
    customers = tables.load_customers(table_jobs._master(spark, sf001))
    built = envelope.build_events(envelope.enrich_activity(table_jobs._activity(spark, sf001), customers)).where("customer_id >= 1")
    return built.withColumn("seq", F.row_number().over(Window.orderBy("event_time", "source_key")).cast("bigint")).persist()


def test_every_step_leaves_its_output(spark, run, arrived, sf001):
    serving, state = jobs.Serving(root=f"{run}/serving"), jobs.state_store(spark, f"{run}/run/state")
    assert jobs.serving_status(spark, serving).where("not available").isEmpty()
    history = tables.read_history(spark, f"{run}/run/archive")
    wanted = arrived.select(*S.EVENT_COLUMNS[1:])
    assert same_rows(spark_rows(history.select(*S.EVENT_COLUMNS[1:])), spark_rows(wanted))
    assert history.where("concat_ws('-', year, month, day) != cast(to_date(event_time) as string)").isEmpty()

    unique = dedup.first_arrivals(arrived)
    summaries = operations.customer_operations(unique)
    assert same_rows(spark_rows(state.read("operations", S.OPERATIONS)), spark_rows(summaries))
    assert same_rows(spark_rows(state.read("alerts", S.ALERT)), spark_rows(operations.billing_alerts(unique)))
    assert state.read("ledger", S.LEDGER).count() == unique.count() < arrived.count()
    assert same_rows(spark_rows(serving.find(spark, "analytics_event_volume")), spark_rows(insights.event_volume(arrived)))

    activity, kept = table_jobs._activity(spark, sf001), spark.read.parquet(f"{run}/run/quarantine")
    assert kept.count() + history.count() == activity.count()
    assert {x.reason for x in kept.select("reason").distinct().collect()} == {"event_type", "customer_id"}
    published = spark.read.parquet(f"{run}/run/published")
    assert published.count() == history.count() and published.where("key is null").isEmpty()


def test_summary_and_segment_of_each_customer(spark, run, arrived, sf001):
    serving = jobs.Serving(root=f"{run}/serving")
    segments = serving.find(spark, "customer_segment_scores").select("customer_id", "segment")
    wanted = segmentation.assign_segments(segmentation.customer_features(arrived), table_jobs._centres(spark, sf001))
    assert same_rows(spark_rows(segments), spark_rows(wanted.select("customer_id", "segment")))


def test_repeated_activity_and_invalid_customers(spark, scratch):
    """Made-up activity: a repeated payment, a customer with id 0, and one without activity."""
    row = lambda key, customer, kind, time, status=None: (key, customer, kind, time, None, None, None, 12.0, status, None, None, None)
    rows = [row(5, 7, "payment", "2026-07-01 10:00:00", "failed")] * 3 + [
        row(4, 7, "payment", "2026-07-01 10:00:00", "paid"), row(6, 0, "usage", "2026-07-02 00:00:00"),
    ]
    names = ", ".join(f"{x.name} {'string' if x.name == 'occurred_at' else x.dataType.simpleString()}" for x in S.ACTIVITY)
    activity = spark.createDataFrame(rows, names).withColumn("occurred_at", F.col("occurred_at").cast("timestamp"))
    master = spark.createDataFrame([(k, 3, 9.0, "Month", "DSL", "card", " ") for k in (0, 7, 8)], S.CUSTOMER_MASTER)
    serving = jobs.Serving(root=f"{scratch}/serving")
    centres = [(0, [0.0] * 5), (1, [3.0, 0.0, 0.0, 0.0, 3.0])]
    found = run_platform(spark, activity, master, centres, f"{scratch}/run", serving).collect()
    assert [(x.customer_id, x.events_processed, x.failed_payments, x.alert_level, x.segment) for x in found] == [(7, 2, 1, "high", 1)]
    assert serving.find(spark, "analytics_payment_failure_rate").first().payments == 4
    assert [x.reason for x in spark.read.parquet(f"{scratch}/run/quarantine").collect()] == ["customer_id"]
