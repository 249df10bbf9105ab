"""Audit, billing and drift reports over small hand-made rows, and serving tables that cannot be read."""

from datetime import date, datetime

import pytest

from subscriber_insights.operators import audit, billing, segmentation
from subscriber_insights.sources import sinks

EVENT = "seq long, event_id string, event_time timestamp, event_type string, customer_id long, payload struct<amount: double, status: string>"


def at(day, hour=0):
    return datetime(2026, 9, day, hour)


def events(spark, *rows):
    return spark.createDataFrame(rows, EVENT)


def test_audit_finds_each_disagreement_once(spark):
    failed, paid = (5.0, "failed"), (5.0, "paid")
    archive = events(
        spark,
        (1, "lost", at(1), "invoice", 7, (5.0, None)),
        (2, "unalerted", at(1), "payment", 7, failed),
        (3, "waiting", at(1), "payment", 7, failed),
        (4, "paid", at(1), "payment", 8, paid),
        (5, "paid", at(1), "payment", 8, failed),
        (6, "fine", at(1), "payment", 8, failed),
        (6, "fine", at(1), "payment", 8, failed),
    )
    ledger = spark.createDataFrame([(x,) for x in ("unalerted", "paid", "fine", "gone")], "event_id string")
    alerts = spark.createDataFrame([("paid", 8), ("fine", 8), ("gone", 9)], "event_id string, customer_id long")
    found = [tuple(r) for r in audit.audit_operations(archive, ledger, alerts).collect()]
    assert sorted(found) == [
        ("gone", "alert_unfounded", 9), ("gone", "not_archived", 9), ("lost", "skipped", 7),
        ("paid", "alert_unfounded", 8), ("unalerted", "alert_missing", 7),
    ]


def test_audit_of_empty_tables(spark):
    ids = spark.createDataFrame([], "event_id string, customer_id long")
    assert audit.audit_operations(events(spark), ids, ids).count() == 0


def test_monthly_billing(spark):
    rows = events(
        spark,
        (1, "a", at(1), "invoice", 7, (10.5, None)),
        (2, "b", at(30, 23), "payment", 7, (4.0, "paid")),
        (3, "c", at(30, 23), "payment", 7, (None, "failed")),
        (4, "d", datetime(2026, 10, 1), "payment", 7, (3.0, "pending")),
        (5, "e", at(1), "usage", 8, (3.0, "paid")),
    )
    found = sorted(tuple(r) for r in billing.monthly_billing(rows).collect())
    assert found == [(7, date(2026, 9, 1), 10.5, 4.0, 0.0), (7, date(2026, 10, 1), 0.0, 0.0, 0.0)]


def test_worklist_takes_the_next_strictly_later_payment(spark):
    paid = (1.0, "paid")
    rows = events(
        spark,
        (1, "a", at(1, 9), "payment", 7, paid),
        (2, "b", at(1, 12), "payment", 7, paid),
        (3, "c", at(4, 8), "payment", 7, paid),
        (4, "d", at(3, 8), "payment", 7, (1.0, "failed")),
        (5, "e", at(9, 8), "payment", 7, paid),
    )
    alerts = spark.createDataFrame(
        [("same day", 7, "m", at(1, 9), False), ("twin", 7, "m", at(1, 9), False), ("later day", 7, "m", at(1, 12), False),
         ("never", 7, "m", at(9, 8), False), ("stranger", 8, "m", at(1), False), ("closed", 7, "m", at(1), True)],
        "event_id string, customer_id long, message string, created_at timestamp, resolved boolean",
    )
    assigned = spark.createDataFrame([(7, 2)], "customer_id long, segment int")
    found = {r["event_id"]: (r["paid_at"], r["segment"]) for r in billing.alert_worklist(alerts, rows, assigned).collect()}
    assert found == {
        "same day": (at(1, 12), 2), "twin": (at(1, 12), 2), "later day": (at(4, 8), 2),
        "never": (None, 2), "stranger": (None, None),
    }


def test_segment_drift_leaves_out_inactive_customers(spark):
    before = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 2)], "customer_id long, segment int")
    after = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "customer_id long, segment int")
    found = sorted(tuple(r) for r in segmentation.segment_drift(before, after).collect())
    assert found == [(0, 2, 1), (1, 1, 0)]


def test_unreachable_database_is_not_an_empty_table(spark):
    with pytest.raises(Exception, match="(?i)driver"):
        sinks.read_serving_table(spark, "scores", "customer_id long", jdbc_url="jdbc:missing://nowhere/db")


def test_payments_cover_the_oldest_invoices_first(spark):
    """Made-up amounts: one that rounds up, one below a cent, none, and payments that don't count."""
    rows = [
        ("a", "invoice", "2026-07-02", 10.005, None), ("b", "invoice", "2026-07-01", 5.0, None), ("c", "invoice", "2026-07-02", 3.0, None),
        ("d", "invoice", "2026-06-01", 0.001, None), ("e", "invoice", "2026-06-01", None, None), ("f", "invoice", "2026-06-01", float("inf"), None),
        ("p", "payment", "2026-08-01", 7.0, "paid"), ("q", "payment", "2026-08-01", 50.0, "failed"), ("r", "payment", "2026-08-01", -4.0, "paid"),
    ]
    events = spark.createDataFrame(rows, "event_id string, event_type string, day string, amount double, status string").selectExpr(
        "event_id", "1L customer_id", "event_type", "cast(day as timestamp) event_time",
        "named_struct('invoice_id', 'i', 'amount', amount, 'status', status) payload",
    )
    found = {x.event_id: (str(x.amount), str(x.open_amount)) for x in billing.unpaid_invoices(events).collect()}
    assert found == {"a": ("10.01", "8.01"), "c": ("3.00", "3.00")}
