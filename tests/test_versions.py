"""Tables made of parts: runs add only their own rows, and versions switch at once."""

import pytest

from subscriber_insights import schema as S
from subscriber_insights.operators import operations
from subscriber_insights.plans import jobs
from subscriber_insights.sources import files, tables
from subscriber_insights.sources.versions import MERGED_AT_ONCE, PartedTables, Versions


@pytest.fixture()
def saved(sf001) -> dict:
    names = {"operations": "operations_state", "alerts": "alert_state", "ledger": "processed_ledger"}
    return {name: tables.table_path(sf001, table) for name, table in names.items()}


def test_a_run_adds_only_its_own_ids_and_a_rerun_changes_nothing(spark, sf001, scratch, saved):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    store = jobs.state_store(spark, scratch, **saved)
    first = jobs.apply_new_events(history, store)
    version, parts = store.latest()
    assert parts["ledger"][0] == saved["ledger"] and parts["alerts"][0] == saved["alerts"]
    ledger, known = store.read("ledger", S.LEDGER), tables.read_ledger(spark, saved["ledger"])
    added = spark.read.parquet(*parts["ledger"][1:])
    assert 0 < added.count() == ledger.count() - known.count()
    assert ledger.select("event_id").distinct().count() == ledger.count()
    assert added.join(known, "event_id", "left_semi").isEmpty()

    wanted = operations.merge_alerts(
        tables.read_alerts(spark, saved["alerts"]),
        operations.billing_alerts(history.join(added, "event_id", "left_semi").dropDuplicates(["event_id"])),
    )
    alerts = store.read("alerts", S.ALERT)
    assert alerts.select("event_id", "resolved").exceptAll(wanted.select("event_id", "resolved")).isEmpty()
    assert alerts.count() == wanted.count()

    again = jobs.apply_new_events(history, store)
    assert store.latest() == (version, parts)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_a_crash_before_the_version_is_written_leaves_the_old_one(spark, sf001, scratch, saved, monkeypatch):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    store = jobs.state_store(spark, scratch, **saved)
    before = {name: store.read(name, schema).count() for name, schema in jobs.STATE.items()}

    def crash(*args, **kwargs):
        raise OSError("lost")

    monkeypatch.setattr(PartedTables, "commit", crash)
    with pytest.raises(OSError, match="lost"):
        jobs.apply_new_events(history, store)
    monkeypatch.undo()
    assert {name: store.read(name, schema).count() for name, schema in jobs.STATE.items()} == before
    jobs.apply_new_events(history, store)
    assert store.latest()[0] == 1


def test_many_runs_leave_few_parts(spark, scratch):
    store, parts = PartedTables(spark, scratch), []
    for k in range(2 * MERGED_AT_ONCE + 3):
        parts = store.with_part(parts, "ids", spark.range(k, k + 1, 1, 1), "id bigint")
        store.commit({"ids": parts}, after=k - 1)
    assert len(parts) == 5
    assert sorted(x.id for x in store.read("ids", "id bigint").collect()) == [*range(2 * MERGED_AT_ONCE + 3)]


def test_unfinished_versions_are_passed_over_and_writers_notice_each_other(spark, scratch):
    one, other = Versions(spark, scratch), Versions(spark, scratch)
    assert one.latest() == (-1, {})
    one.commit({"a": 1}, after=-1)
    files.create_text(spark, one._path(1), '{"a": ')
    assert other.latest() == (0, {"a": 1})
    assert other.commit({"a": 2}, after=0) == 2
    with pytest.raises(RuntimeError, match="version 2"):
        one.commit({"a": 3}, after=0)
    assert one.latest() == (2, {"a": 2})
