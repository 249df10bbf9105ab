"""Rules that hold to the last character, and versions that agree with their ledger."""

import random
import time

from pyspark.sql import functions as F

from subscriber_insights import schema as S
from subscriber_insights.functions import columns as C
from subscriber_insights.operators import segmentation
from subscriber_insights.plans import jobs, table_jobs
from subscriber_insights.sources import files, sinks, tables


def values(spark, texts, column):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    return [r[1] for r in df.select("i", column(F.col("x"))).orderBy("i").collect()]


def test_instants_take_every_offset_and_no_trailing_newline(spark):
    texts = ["2026-06-01T10:00+19:00", "2026-06-01T10:00:30.5-23:59", "2026-06-01T10:00:00Z", "2026-06-01T10:00:00", "2026-06-01T10:00:00Z\n", "2026-06-01T10:00+24:00", "2026-06-01"]
    found = values(spark, texts, lambda x: C.parse_instant(x).cast("string"))
    assert found == ["2026-05-31 15:00:00", "2026-06-02 09:59:30.5", "2026-06-01 10:00:00", "2026-06-01 10:00:00", None, None, None]


def test_amount_text_is_the_shortest_at_every_magnitude(spark):
    random.seed(5)
    numbers = [random.uniform(-10, 10) * 10.0**e for e in range(-20, 25)] + [0.00012345678901234, 1e-11, 1e7, 120000000.0, 0.0, 12.5]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    for x, text in df.select("x", C.shortest_double_text(F.col("x"))).collect():
        assert float(text) == x and "E" not in text and "." in text
        assert len(text.replace("-", "").replace(".", "").strip("0")) <= len(repr(x).split("e")[0].replace("-", "").replace(".", "").strip("0"))


def test_fifty_centres_are_scored_in_seconds_and_ties_go_to_the_lowest(spark):
    rows = [(k, *[float(k)] * len(S.FEATURES)) for k in range(10)]
    features = spark.createDataFrame(rows, ["customer_id", *S.FEATURES])
    centres = [(k, [float(k // 2)] * len(S.FEATURES)) for k in range(50)]
    began = time.time()
    found = segmentation.assign_segments(features, centres).collect()
    assert {x.customer_id: x.segment for x in found} == {k: 2 * k for k in range(10)}
    assert time.time() - began < 30


def test_cutoff_reads_only_later_days(spark, sf001, scratch):
    daily = tables.envelope_only(tables.read_archive(spark, sf001)).withColumns(
        dict(zip(("year", "month", "day"), C.day_parts(F.col("event_time"))))
    )
    daily.write.partitionBy("year", "month", "day").parquet(f"{scratch}/event_archive.parquet")
    found = table_jobs.post_cutoff_events(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "2026-09-15" in plan
    assert found.count() == table_jobs.post_cutoff_events(spark, sf001).count()


def test_each_key_is_sent_by_one_task_in_arrival_order(spark):
    messages = spark.createDataFrame([(k * 7919 % 1000, str(k % 3), "v") for k in range(1000)], "seq long, key string, value string")
    sent = sinks.ordered_by_key(messages).select(F.spark_partition_id().alias("task"), "key", "headers").collect()
    tasks, last = {}, {}
    for x in sent:
        seq = int(bytes(x.headers[0].value))
        assert tasks.setdefault(x.key, x.task) == x.task and last.get(x.key, -1) < seq
        last[x.key] = seq
