"""Compaction of the daily archive: no event changes, days switch at once, compact days stay."""

import os

import pytest
from pyspark.sql import functions as F

from subscriber_insights import schema as S
from subscriber_insights.functions.columns import day_parts, format_instant
from subscriber_insights.operators import envelope
from subscriber_insights.plans.history_import import import_history
from subscriber_insights.sources import tables
from subscriber_insights.sources.archive import DailyArchive, with_slots
from subscriber_insights.sources.versions import Versions


def store(events, path: str, tasks: int) -> None:
    daily = events.select(*S.EVENT_COLUMNS, *day_parts(F.col("event_time")))
    daily.repartition(tasks).write.mode("append").partitionBy("year", "month", "day").parquet(path)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def days(spark, sf001):
    """Ten days, and one later day of a single file."""
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    return history.where("event_time >= '2026-07-01' and event_time < '2026-07-11'").persist()


def listing(path: str) -> dict[str, tuple[int, int]]:
    found = {}
    for folder, _, names in os.walk(path):
        if "/day=" in folder and "/_compact/" not in folder:
            sizes = [os.path.getsize(f"{folder}/{x}") for x in names if x[0] not in "._"]
            day = "-".join(x.split("=")[1] for x in folder.split("/")[-3:])
            if sizes:
                found[day] = (len(sizes), sum(sizes))
    return found


def test_compaction_changes_no_event_and_runs_once(spark, days, scratch):
    path = f"{scratch}/archive"
    store(days, path, 6)
    archive = DailyArchive(spark, path)
    assert {str(x.event_day): (x.files, x.bytes) for x in archive.report().collect()} == listing(path)
    before = archive.events().persist()
    before.count()

    done = archive.compact().collect()
    assert len(done) == 10 and all((x.files_before, x.files_after) == (6, 1) for x in done)
    assert same(archive.events(), before) and same(tables.read_history(spark, path), before)
    assert archive.compact().isEmpty()
    report = archive.report().collect()
    assert {x.files for x in report} == {1} and sum(x.events for x in report) == days.count()

    # A late event of a compacted day, and another day.
    late = days.orderBy("seq").limit(1).withColumn("seq", F.lit(10**12))
    store(late, path, 1)
    store(late.withColumn("event_time", F.lit("2026-08-01 00:00:00").cast("timestamp")), path, 1)
    assert archive.events().where(f"seq = {10**12}").count() == 2
    assert archive.events().count() == days.count() + 2
    cut = envelope.after_cutoff(tables.read_history(spark, path), "2026-07-10T00:00:00Z")
    assert cut.count() == days.where("event_time > '2026-07-10'").count() + 1 + late.where("event_time > '2026-07-10'").count()
    again = archive.compact().collect()
    assert [x.files_before for x in again] == [2]
    assert archive.events().count() == days.count() + 2


def test_large_days_keep_several_files(spark, days, scratch):
    store(days, scratch + "/archive", 8)
    archive = DailyArchive(spark, scratch + "/archive")
    bytes_of_a_day = archive.report().agg(F.max("bytes")).first()[0]
    done = archive.compact(target_bytes=bytes_of_a_day // 3).collect()
    assert done and {x.files_after for x in done} <= {2, 3, 4}
    assert archive.events().count() == days.count()


def test_a_crash_leaves_every_day_as_it_was(spark, days, scratch, monkeypatch):
    path = f"{scratch}/archive"
    store(days, path, 3)
    archive = DailyArchive(spark, path)
    before = archive.events().persist()
    before.count()

    def crash(*args, **kwargs):
        raise OSError("lost")

    monkeypatch.setattr(Versions, "commit", crash)
    with pytest.raises(OSError, match="lost"):
        archive.compact()
    monkeypatch.undo()
    assert same(archive.events(), before) and archive.files().where("compact").isEmpty()
    assert archive.compact().count() == 10 and same(archive.events(), before)


def test_import_of_an_archive_without_arrival_order(spark, days, scratch):
    """Lines lie in folders by day of writing; equal lines share a seq, others are ordered by time."""
    old = days.select(*S.EVENT_COLUMNS[1:]).withColumn("event_time", format_instant(F.col("event_time")))
    old.withColumn("written", F.pmod(F.hash("event_id"), F.lit(3))).write.partitionBy("written").json(f"{scratch}/old")
    found = import_history(spark, f"{scratch}/old", f"{scratch}/new").persist()
    assert same(found.select(*S.EVENT_COLUMNS[1:]), days.select(*S.EVENT_COLUMNS[1:]))
    distinct = found.select(*S.EVENT_COLUMNS).distinct().orderBy("seq").collect()
    assert len({x.seq for x in distinct}) == len(distinct) == days.select(*S.EVENT_COLUMNS[1:]).distinct().count()
    order = [(x.event_time, x.event_id) for x in distinct]
    assert order == sorted(order)


def test_events_get_their_new_file_without_gathering_whole_days(spark, days):
    rows = days.select("*", *day_parts(F.col("event_time")))
    plan = [(*x, 2 * k, 2) for k, x in enumerate(rows.select("year", "month", "day").distinct().collect())]
    placed = with_slots(rows, plan)
    assert "Exchange hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.count() == rows.count() and placed.select("slot").distinct().count() == 2 * len(plan)
