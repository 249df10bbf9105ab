"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, map-side reduction, reuse."""

from subscriber_insights.plans import table_jobs as T


def _plan(df, run=False):
    """The formatted physical plan."""
    if run:
        df.write.format("noop").mode("overwrite").save()
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cutoff_filter_reaches_the_scan(spark, sf001):
    plan = _plan(T.post_cutoff_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThan(event_time," in plan
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_summary_prunes_columns_and_reduces_map_side(spark, sf001):
    df = T.customer_operations(spark, sf001)
    plan = _plan(df, run=True)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "customer:" not in schema and "data_gb" not in schema
    assert "payload:struct<amount:double,status:string>" in schema
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_max_by" in plan and "partial_count" in plan


def test_volume_is_a_partial_then_final_hash_aggregate(spark, sf001):
    plan = _plan(T.event_volume(spark, sf001), run=True)
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_lateness_deduplicates_once(spark, sf001):
    df = T.late_arrivals(spark, sf001)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_scoring_needs_no_join(spark, sf001):
    plan = _plan(T.assign_segments(spark, sf001), run=True)
    assert "Join" not in plan and "CartesianProduct" not in plan
