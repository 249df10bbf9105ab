"""Operational tables for staff: the file store's rows, and the order of the database's transaction."""

from collections import Counter

import pytest

from subscriber_insights import schema as S
from subscriber_insights.operators import dedup, operations
from subscriber_insights.plans import jobs, table_jobs
from subscriber_insights.run_job import options
from subscriber_insights.sources import tables
from subscriber_insights.sources.serving_database import MERGE, ServingDatabase


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_rows_join_summaries_and_alerts(spark, data, request):
    folder = request.getfixturevalue(data)
    found = {x.customer_id: x for x in table_jobs.publish_operations(spark, folder).collect()}
    summaries = {x.customer_id: x for x in table_jobs.merge_operations(spark, folder).collect()}
    saved = tables.read_alerts(spark, tables.table_path(folder, "alert_state")).collect()
    ledger = tables.read_ledger(spark, tables.table_path(folder, "processed_ledger"))
    history = tables.envelope_only(tables.read_archive(spark, folder))
    known = {x.event_id for x in saved}
    fresh = operations.billing_alerts(dedup.unprocessed_events(dedup.first_arrivals(history), ledger)).collect()
    alerts = saved + [x for x in fresh if x.event_id not in known]
    total, still_open = Counter(x.customer_id for x in alerts), Counter(x.customer_id for x in alerts if x.resolved is False)
    assert found.keys() == summaries.keys() | total.keys()
    for customer, row in found.items():
        assert (row.alerts, row.open_alerts) == (total[customer], still_open[customer])
        expected = summaries.get(customer)
        assert all(row[x] == (expected[x] if expected else None) for x in S.OPERATIONS_COLUMNS[1:])


def test_a_rerun_changes_nothing(spark, odd, scratch):
    history = tables.envelope_only(tables.read_archive(spark, odd))
    store = jobs.state_store(spark, scratch, alerts=tables.table_path(odd, "alert_state"))
    first = jobs.apply_new_events(history, store)
    version = store.latest()
    assert jobs.apply_new_events(history.union(history), store).exceptAll(first).isEmpty()
    assert store.latest() == version


class Connection:
    """Stands in for a database connection and notes what it is asked to do."""

    def __init__(self, failing: str | None = None):
        self.failing, self.calls = failing, []

    def __getattr__(self, name):
        return lambda *_: self.calls.append(name)

    def createStatement(self):
        return self

    def execute(self, sql):
        self.calls.append(sql)
        if sql == self.failing:
            raise OSError("connection lost")


def test_a_batch_is_committed_whole_or_rolled_back(spark):
    whole, broken = Connection(), Connection(failing=MERGE[2])
    ServingDatabase(spark, "jdbc:none", {}, lambda: whole).together(MERGE)
    assert whole.calls == ["setAutoCommit", *MERGE, "commit", "close"]
    with pytest.raises(OSError):
        ServingDatabase(spark, "jdbc:none", {}, lambda: broken).together(MERGE)
    assert broken.calls == ["setAutoCommit", *MERGE[:3], "rollback", "close"]


def test_a_database_needs_its_driver():
    with pytest.raises(SystemExit):
        options(["operations", "--output", "out", "--messages", "in", "--jdbc-url", "jdbc:none"])
