"""Erasure: exactly the customers' rows go, everywhere, and nothing else is rewritten."""

import json

import pytest
from pyspark.sql import functions as F

from subscriber_insights import schema as S
from subscriber_insights.functions.columns import day_parts
from subscriber_insights.operators import envelope
from subscriber_insights.plans import erasure, jobs
from subscriber_insights.sources import tables
from subscriber_insights.sources.archive import DailyArchive
from subscriber_insights.sources.versions import PartedTables

GONE = 7000000042


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ids_count_only_as_numbers_of_their_own(spark):
    # Message texts made up for the test, defective ones included.
    texts = {
        '{"customer_id": 42}': [42], "42": [42], '{"customer_id": "42", broken': [42], "x42y": [42], "142 420 4 2": [],
        "1.42": [42], "-5": [5, -5], "3-5": [5], "": [], "no number": [], None: [],
    }
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    for wanted in (42, 5, -5):
        found = {x.text for x in rows.where(erasure.mentions(F.col("text"), [wanted])).collect()}
        assert found == {text for text, ids in texts.items() if wanted in ids}


@pytest.fixture()
def platform(spark, odd, scratch):
    """A small platform: three days of events, one of them the customer's alone, and every stored table."""
    history = tables.envelope_only(tables.read_archive(spark, odd))
    other = F.col("customer_id") != GONE
    days = history.where((F.to_date("event_time") == "2026-07-01") & other).unionByName(
        history.where((F.to_date("event_time") == "2026-07-02"))
    ).unionByName(history.where((F.to_date("event_time") == "2026-07-03") & ~other))
    days.select("*", *day_parts(F.col("event_time"))).write.partitionBy("year", "month", "day").parquet(f"{scratch}/archive")
    archive, store = DailyArchive(spark, f"{scratch}/archive"), PartedTables(spark, f"{scratch}/tables")
    parts = {}
    for name, (schema, _) in erasure.stored_rows([GONE]).items():
        if name == "published_messages":
            rows = envelope.publish_events(days)
        elif name == "quarantined_messages":
            made_up = [(1, f'{{"customer_id": {GONE}', "body"), (2, "{", "body"), (3, None, "body")]
            rows = spark.createDataFrame(made_up, schema)
        else:
            rows = spark.read.schema(schema).parquet(tables.table_path(odd, name))
        parts[name] = [store.write_part(name, rows)]
    # A second part without the customer.
    parts["activity_feed"].append(store.write_part("activity_feed", store.spark.read.parquet(parts["activity_feed"][0]).where(other)))
    store.commit(parts, after=-1)
    serving = jobs.Serving(root=f"{scratch}/serving")
    scores = spark.createDataFrame([(GONE, 1), (5, 2), (None, 3)], "customer_id bigint, segment int")
    serving.publish(scores, "customer_segment_scores")
    return archive, store, serving


def test_only_the_customers_rows_go(spark, platform):
    archive, store, serving = platform
    wanted = erasure.stored_rows([GONE])
    before = {name: store.read(name, schema) for name, (schema, _) in wanted.items()}
    expected = {name: rows.where(~F.coalesce(wanted[name][1], F.lit(False))) for name, rows in before.items()}
    events = archive.events()
    expected_events = events.where(f"customer_id != {GONE}")
    counts = {name: (before[name].count() - rows.count(), rows.count()) for name, rows in expected.items()}
    counts["event_archive"] = (events.count() - expected_events.count(), expected_events.count())
    parts = store.latest()[1]

    report = {x.table_name: (x.removed, x.kept) for x in erasure.erase_customers(archive, store, serving, [GONE]).collect()}
    assert report == {x: n for x, n in counts.items() if x not in ("published_messages", "quarantined_messages")}
    assert len(report) == 6 and all(removed for removed, _ in report.values())
    assert all(same(store.read(name, wanted[name][0]), rows) for name, rows in expected.items())
    assert same(archive.events(), expected_events) and same(tables.read_history(spark, archive.path), expected_events)
    assert all(json.loads(x.value)["customer_id"] != GONE for x in store.read("published_messages", S.RAW_EVENTS).collect())
    assert {x.customer_id for x in serving.find(spark, "customer_segment_scores").collect()} == {5, None}
    # The day and the part without the customer stay as they were; the customer's own day is empty.
    days = archive.versions.latest()[1]
    assert days.keys() == {"2026-07-02", "2026-07-03"} and days["2026-07-03"]["run"] is None
    assert store.latest()[1]["activity_feed"][1] == parts["activity_feed"][1]
    assert {str(x.event_day) for x in archive.report().collect()} == {"2026-07-01", "2026-07-02"}

    version = store.latest()[0], archive.versions.latest()[0]
    again = erasure.erase_customers(archive, store, serving, [GONE, -987654321]).collect()
    assert {x.table_name: (x.removed, x.kept) for x in again} == {name: (0, kept) for name, (_, kept) in report.items()}
    assert version == (store.latest()[0], archive.versions.latest()[0])


def test_a_removed_day_takes_late_events(spark, platform):
    archive, store, serving = platform
    erasure.erase_customers(archive, store, serving, [GONE])
    late = archive.events().limit(1).withColumns({"day": F.lit("03"), "seq": F.lit(10**12)})
    late.write.mode("append").partitionBy("year", "month", "day").parquet(archive.path)
    assert archive.events().where("day = '03'").count() == 1
    archive.compact(1)
    assert archive.events().where("day = '03'").count() == 1
