"""Dashboard panels, and defaults when tables are missing."""

from subscriber_insights.plans import jobs, table_jobs


def test_kpis_are_zero_without_state_tables(spark, scratch):
    row = table_jobs.overview_kpis(spark, f"{scratch}/no-tables").first()
    assert (row["customers"], row["events"], row["failed_payments"]) == (0, 0, 0)


def test_overview_panels(spark, sf001):
    panels = table_jobs.overview(spark, sf001)
    counts = {r["panel"]: r["count"] for r in panels.groupBy("panel").count().collect()}
    assert counts["kpis"] == 3 and counts["payment_failure_rate"] == 3
    assert counts["recent_customers"] == 10 and counts["recent_open_alerts"] == 10 and counts["latest_segments"] == 10
    assert counts["event_volume"] == 5 and "notices" not in counts


def test_overview_defaults_when_serving_tables_are_missing(spark, sf001, scratch):
    ops = table_jobs._operations_state(spark, sf001)
    alerts = table_jobs._alert_state(spark, sf001)
    panels = jobs.overview(spark, ops, alerts, jobs.Serving(root=f"{scratch}/empty"))
    counts = {r["panel"]: r["count"] for r in panels.groupBy("panel").count().collect()}
    assert "event_volume" not in counts and "latest_segments" not in counts
    assert counts["kpis"] == 3
    notices = {r["item"]: r["detail"] for r in panels.where("panel = 'notices'").collect()}
    assert notices == {t: jobs.ANALYTICAL_NOTICE for t in jobs.SERVING_TABLES if t not in ("customer_operations", "billing_alerts")}


def test_overview_before_anything_was_published(spark, scratch):
    panels = jobs.overview(spark, None, None, jobs.Serving(root=f"{scratch}/empty"))
    notices = {r["item"]: r["detail"] for r in panels.where("panel = 'notices'").collect()}
    assert notices == {name: notice for name, (_, notice) in jobs.SERVING_TABLES.items()}
    assert [r["value"] for r in panels.where("panel = 'kpis'").collect()] == [0, 0, 0]


def test_serving_status_tells_missing_from_empty(spark, sf001, scratch):
    serving = jobs.Serving(root=f"{scratch}/serving")
    serving.publish(table_jobs._operations_state(spark, sf001).limit(0), "customer_operations")
    serving.publish(spark.range(3).selectExpr("id customer_id", "0 segment", "timestamp '2026-01-01' scored_at"), "customer_segment_scores")
    found = {x.table_name: x for x in jobs.serving_status(spark, serving).collect()}
    assert set(found) == set(jobs.SERVING_TABLES)
    empty, scores, missing = found["customer_operations"], found["customer_segment_scores"], found["billing_alerts"]
    assert (empty.available, empty.stored_rows, empty.newest, empty.notice) == (True, 0, None, None)
    assert (scores.stored_rows, str(scores.newest)) == (3, "2026-01-01 00:00:00")
    assert (missing.available, missing.stored_rows, missing.notice) == (False, None, jobs.OPERATIONAL_NOTICE)


def test_overview_panels_agree_with_the_reports(spark, sf001):
    panels = table_jobs.overview(spark, sf001)

    def panel(name):
        return [r for r in panels.where(f"panel = '{name}'").orderBy("place").collect()]

    kpis = table_jobs.overview_kpis(spark, sf001).first()
    assert [(r["item"], r["value"]) for r in panel("kpis")] == [
        ("customers", float(kpis["customers"])), ("events", float(kpis["events"])),
        ("failed_payments", float(kpis["failed_payments"])),
    ]
    volume = table_jobs.ranked_event_volume(spark, sf001).orderBy("place").collect()
    assert [(r["item"], r["value"]) for r in panel("event_volume")] == [(r["event_type"], float(r["events"])) for r in volume]
    recent = table_jobs.recent_customers(spark, sf001).orderBy("place").collect()
    assert [int(r["item"]) for r in panel("recent_customers")] == [r["customer_id"] for r in recent]
    open_alerts = table_jobs.recent_open_alerts(spark, sf001).orderBy("place").collect()
    assert [r["item"] for r in panel("recent_open_alerts")] == [r["event_id"] for r in open_alerts]
    rate = table_jobs.payment_failure_rate(spark, sf001).first()
    assert [r["value"] for r in panel("payment_failure_rate")][:2] == [float(rate["payments"]), float(rate["failed_payments"])]
    assert abs(panel("payment_failure_rate")[2]["value"] - round(rate["failure_rate"], 2)) < 1e-12
