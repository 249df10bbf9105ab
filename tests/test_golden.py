from decimal import Decimal

import golden
from pyspark.sql import functions as F

from subscriber_insights.operators import dedup, insights, operations, overview, segmentation
from subscriber_insights.operators.envelope import after_cutoff
from subscriber_insights import schema as S


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_operations(spark):
    ops = _by_key(operations.customer_operations(dedup.first_arrivals(golden.events(spark))), "customer_id")
    expect = {
        1: ("usage", "failed", Decimal(71), 1, "normal", 4, 10),
        2: ("payment", "paid", Decimal(29), 2, "high", 3, 10),
        3: ("payment", "failed", Decimal(50), 1, "high", 1, 10),
        4: ("support_call", "issued", Decimal(100), 0, "normal", 2, 8),
        5: ("usage", None, None, 0, "normal", 2, 11),
    }
    assert set(ops) == set(expect)
    for cid, (typ, status, amount, failed, level, n, hour) in expect.items():
        r = ops[cid]
        assert r["last_event_type"] == typ
        assert r["payment_status"] == status
        assert r["payment_amount"] == amount
        assert r["failed_payments"] == failed
        assert r["alert_level"] == level
        assert r["events_processed"] == n
        assert r["last_event_time"].hour == hour


def test_alerts_and_kpis(spark):
    unique = dedup.first_arrivals(golden.events(spark))
    alerts = operations.billing_alerts(unique)
    newest_first = [r["event_id"][-2:] for r in alerts.orderBy(F.col("created_at").desc()).collect()]
    assert newest_first == ["08", "06", "05", "03"]
    msg = alerts.where(F.col("event_id").endswith("03")).first()["message"]
    assert msg == "Payment failed: 70.5"
    ops = operations.customer_operations(unique)
    kpis = overview.overview_kpis(ops, alerts).first()
    assert (kpis["customers"], kpis["events"], kpis["failed_payments"]) == (5, 12, 4)
    order = [r["customer_id"] for r in overview.recent_customers(ops).collect()]
    assert order == [5, 3, 2, 1, 4]


def test_insights_count_every_delivery(spark):
    ev = golden.events(spark)
    vol = {r["event_type"]: r["events"] for r in insights.event_volume(ev).collect()}
    assert vol == {"payment": 6, "usage": 3, "invoice": 2, "plan_change": 1, "support_call": 1}
    rate = insights.payment_failure_rate(ev).first()
    assert (rate["payments"], rate["failed_payments"]) == (6, 5)
    assert abs(rate["failure_rate"] - 5 / 6) < 1e-12
    usage = {r["internet_service"]: (r["average_data_gb"], r["minutes"]) for r in insights.usage_by_service(ev).collect()}
    assert usage == {"DSL": (2.0, 40), "Fiber": (4.0, 0)}


def test_failure_rate_without_payments(spark):
    rate = insights.payment_failure_rate(golden.events(spark, seqs={1, 2, 5})).collect()
    assert [tuple(r) for r in rate] == [(0, None, 0.0)]


def test_features_whole_history_and_after_cutoff(spark):
    ev = golden.events(spark)
    full = _by_key(segmentation.customer_features(ev), "customer_id")
    assert tuple(full[1][f] for f in S.FEATURES) == (12.0, 70.5, 0, 4.0, 2)
    assert tuple(full[4][f] for f in S.FEATURES) == (60.0, 99.99, 1, 0.0, 0)
    assert tuple(full[5][f] for f in S.FEATURES) == (36.0, 0.0, 0, 4.0, 0)
    late = _by_key(segmentation.customer_features(after_cutoff(ev, "2026-09-15T10:00:00")), "customer_id")
    assert 1 not in late
    assert tuple(late[2][f] for f in S.FEATURES) == (24.0, 0.0, 0, 0.0, 1)
    assert tuple(late[4][f] for f in S.FEATURES) == (60.0, 99.99, 0, 0.0, 0)


def test_merge_over_any_split_equals_whole(spark):
    whole = operations.customer_operations(dedup.first_arrivals(golden.events(spark)))
    for cut in (3, 5, 8, 11):
        first = operations.customer_operations(dedup.first_arrivals(golden.events(spark, set(range(1, cut + 1)))))
        rest_events = dedup.unprocessed_events(
            dedup.first_arrivals(golden.events(spark, set(range(cut + 1, 14)))),
            dedup.first_arrivals(golden.events(spark, set(range(1, cut + 1)))).select("event_id"),
        )
        merged = operations.merge_operations(first, operations.customer_operations(rest_events))
        assert sorted(map(tuple, merged.select(*S.OPERATIONS_COLUMNS).collect())) == sorted(
            map(tuple, whole.select(*S.OPERATIONS_COLUMNS).collect())
        ), cut


def test_merge_alerts_keeps_saved_rows(spark):
    unique = dedup.first_arrivals(golden.events(spark))
    new = operations.billing_alerts(unique)
    saved = new.where(F.col("event_id").endswith("05")).withColumn("resolved", F.lit(True)).withColumn(
        "message", F.lit("kept")
    )
    merged = _by_key(operations.merge_alerts(saved, new), "event_id")
    assert len(merged) == 4
    kept = [r for k, r in merged.items() if k.endswith("05")][0]
    assert kept["resolved"] is True and kept["message"] == "kept"


def test_upsert_replaces_whole_rows(spark):
    unique = dedup.first_arrivals(golden.events(spark))
    new = operations.customer_operations(unique.where(F.col("customer_id") <= 2))
    saved = operations.customer_operations(unique).withColumn("events_processed", F.lit(100).cast("bigint"))
    out = _by_key(operations.upsert_operations(saved, new), "customer_id")
    assert out[1]["events_processed"] == 4 and out[2]["events_processed"] == 3
    assert out[3]["events_processed"] == 100


def test_upsert_creates_the_table_when_absent(spark, scratch):
    from subscriber_insights.plans import jobs

    new = operations.customer_operations(dedup.first_arrivals(golden.events(spark)))
    out = jobs.upsert_summaries(spark, new, f"{scratch}/no-such-table", f"{scratch}/v1")
    assert sorted(r["customer_id"] for r in out.collect()) == [1, 2, 3, 4, 5]
    again = jobs.upsert_summaries(spark, new.where("customer_id = 1"), f"{scratch}/v1", f"{scratch}/v2")
    assert again.count() == 5
