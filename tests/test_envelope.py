"""Envelope building, flattening, lateness and keyed encoding."""

import json
from datetime import datetime, timezone

from compare import same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from subscriber_insights import schema as S
from subscriber_insights.operators import dedup, envelope
from subscriber_insights.sources import tables


def test_late_arrivals_same_for_any_bucket_span(spark, sf001):
    unique = dedup.first_arrivals(tables.envelope_only(tables.read_archive(spark, sf001)))
    w = Window.partitionBy("customer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    naive = (
        unique.withColumn("newest", F.max("event_time").over(w))
        .where(F.col("event_time") < F.col("newest"))
        .select("event_id", "customer_id", "seq", "event_time",
                ((F.unix_micros("newest") - F.unix_micros("event_time")) / 1e6).alias("lateness_seconds"))
    )
    expected = spark_rows(naive)
    assert expected
    for span in (1 << 24, 1 << 16, 1000, 1):
        assert same_rows(spark_rows(dedup.late_arrivals(unique, seq_span=span)), expected), span


def test_publish_events_round_trip(spark, sf001):
    events = tables.envelope_only(tables.read_archive(spark, sf001))
    msgs = envelope.publish_events(events)
    wire = StructType(
        [StructField(f.name, StringType()) if f.name == "event_time" else f for f in S.EVENT.fields if f.name != "seq"]
    )
    back = msgs.select("seq", "key", F.from_json("value", wire).alias("e"))
    back = back.select(
        "seq", "key", "e.event_id", F.to_timestamp("e.event_time").alias("event_time"), "e.event_type",
        "e.customer_id", "e.customer", "e.payload",
    )
    assert back.where(F.col("key") != F.col("customer_id").cast("string")).count() == 0
    assert same_rows(spark_rows(back.drop("key")), spark_rows(events))
    one = json.loads(msgs.first()["value"])
    assert set(one) == set(S.ENVELOPE_FIELDS)
    assert set(one["payload"]) == set(S.PAYLOAD.fieldNames())
    # read in partition order, a key's rows are contiguous and in seq order
    ordered = msgs.withColumn("_i", F.monotonically_increasing_id())
    w = Window.partitionBy("key").orderBy("_i")
    assert ordered.withColumn("_prev", F.lag("seq").over(w)).where(F.col("_prev") > F.col("seq")).count() == 0
    runs = ordered.withColumn("_prev_key", F.lag("key").over(Window.orderBy("_i")))
    assert runs.where(F.col("_prev_key") != F.col("key")).select("key").distinct().count() == runs.select("key").distinct().count() - 1


def test_build_events_ids_and_quarantine(spark, sf001):
    activity = tables.read_activity(spark, tables.table_path(sf001, "activity_feed"))
    customers = tables.load_customers(tables.read_customer_master(spark, tables.table_path(sf001, "customer_master")))
    built = envelope.build_events(envelope.enrich_activity(activity, customers))
    bad = envelope.unbuildable_activity(activity, customers)
    assert built.count() + bad.count() == activity.count()
    ids = built.groupBy("source_key").agg(F.count_distinct("event_id").alias("n"))
    assert ids.where("n > 1").count() == 0
    assert built.select("event_id").distinct().count() == built.select("source_key").distinct().count()
    assert built.where(~F.col("event_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    pay = built.where("event_type = 'payment'").first()
    assert pay["payload"]["method"] == pay["customer"]["payment_method"]
    assert pay["payload"]["data_gb"] is None
    assert set(r["reason"] for r in bad.collect()) <= {"event_type", "customer_id"}


def test_cutoff_prunes_daily_partitions(spark, scratch, sf001):
    events = tables.envelope_only(tables.read_archive(spark, sf001))
    from subscriber_insights.functions.columns import day_parts

    events.select("*", *day_parts(F.col("event_time"))).write.partitionBy("year", "month", "day").parquet(f"{scratch}/a")
    archived = tables.read_history(spark, f"{scratch}/a")
    kept = envelope.after_cutoff(archived, "2026-09-15T10:00:00Z")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    cutoff = datetime(2026, 9, 15, 10, tzinfo=timezone.utc)
    assert kept.count() == events.where(F.col("event_time") > F.lit(cutoff)).count()


def test_keyed_messages_written_and_read_back(spark, sf001, scratch):
    from subscriber_insights.sources.sinks import write_messages

    events = tables.envelope_only(tables.read_archive(spark, sf001))
    msgs = envelope.publish_events(events)
    write_messages(msgs, path=f"{scratch}/messages")
    back = spark.read.parquet(f"{scratch}/messages")
    assert same_rows(spark_rows(back), spark_rows(msgs))
    assert back.count() == events.count()
