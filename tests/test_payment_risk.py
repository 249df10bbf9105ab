"""Payment risk: better than the plain rate, blind to later outcomes, defined on every history."""

import pytest
from pyspark.sql import functions as F

from subscriber_insights import schema as S
from subscriber_insights.plans import jobs
from subscriber_insights.sources import tables

CUTOFF = "2026-09-15T10:00:00Z"


def run(history, root: str, cutoff=CUTOFF):
    return jobs.predict_failed_payments(history, f"{root}/model", f"{root}/out", jobs.Serving(root=f"{root}/serving"), cutoff)


def risks(found) -> dict[str, float]:
    return {x.event_id: x.risk for x in found.collect()}


@pytest.fixture(scope="module")
def history(spark, sf001):
    return tables.envelope_only(tables.read_archive(spark, sf001))


def test_risks_beat_the_plain_rate(spark, sf001, scratch):
    history = tables.envelope_only(tables.read_archive(spark, sf001.replace("sf0.01", "sf0.1")))
    found = run(history, scratch)
    quality = spark.read.parquet(f"{scratch}/out/quality").first()
    assert quality.payments == found.count() >= 2000
    assert quality.log_loss < quality.log_loss_of_rate
    rated = spark.read.parquet(f"{scratch}/serving/customer_payment_risk")
    assert rated.count() == rated.select("customer_id").distinct().count() == history.select("customer_id").distinct().count()
    assert rated.where("risk is null or risk < 0 or risk > 1").isEmpty()


def test_later_outcomes_and_redeliveries_change_no_risk(spark, history, scratch):
    later = (F.col("event_time") > F.lit(CUTOFF).cast("timestamp")) & F.col("payload.status").isNotNull()
    turned = F.when(F.col("payload.status") == "failed", "paid").otherwise("failed")
    changed = history.withColumn("payload", F.when(later, F.col("payload").withField("status", turned)).otherwise(F.col("payload")))
    resent = changed.withColumn("seq", F.col("seq") + 10**9)
    first, second = run(history, f"{scratch}/a"), run(changed.union(resent), f"{scratch}/b")
    expected = risks(first)
    assert second.count() == len(expected) > 0
    assert risks(second) == pytest.approx(expected, abs=1e-6)
    assert first.join(second.withColumnRenamed("failed", "other"), "event_id").where("failed = other").isEmpty()


def event(seq: int, day: int, status: str | None, customer=None, amount: float | None = 20.0):
    payload = (None, None, None, amount, status, None, None, None, None, None)
    return seq, f"event-{seq}", f"2026-09-{day:02d} 12:00:00", "payment", seq % 3, customer, payload


@pytest.mark.parametrize("known", [[], ["paid"] * 6, ["failed"] * 6, ["paid", "failed", None]])
def test_every_history_gives_risks(spark, scratch, known):
    later = [event(100, 20, "paid"), event(101, 20, "failed", ("new", None, "card", -3), float("nan")),
             event(102, 20, "paid", amount=float("inf")), event(103, 20, "paid", amount=None), event(104, 20, None)]
    rows = [event(i, 1, status, ("Month", "DSL", "bank", 5)) for i, status in enumerate(known)] + later
    text = S.EVENT.simpleString().replace("event_time:timestamp", "event_time:string")
    events = spark.createDataFrame(rows, text).withColumn("event_time", F.col("event_time").cast("timestamp"))
    found = risks(run(events, scratch))
    assert found.keys() == {f"event-{i}" for i in range(100, 104)}
    assert all(0 <= x <= 1 for x in found.values())


def test_no_payment_at_all(spark, scratch):
    assert run(spark.createDataFrame([], S.EVENT), scratch).isEmpty()
