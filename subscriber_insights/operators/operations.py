"""Per-customer operational summaries and failed-payment alerts.

"Last" always means last to arrive (highest `seq`), not latest `event_time`: a late
event that arrives last overwrites the last-event fields. The ordered values are
computed with `max_by` aggregates rather than windows, so the summary is one hash
aggregate with a map-side partial step and a hot customer never lands whole in a
single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import ALERT_TYPE, alert_message, is_failed_payment, whole_units


def _status():
    return F.col("payload.status")


def _amount():
    return F.col("payload.amount")


def _failed():
    return is_failed_payment(F.col("event_type"), _status())


def _latest_non_null(value):
    """Value of the highest-seq row where it is not null (rows with a null value are skipped)."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("seq")))


def last_event(unique_events: DataFrame) -> DataFrame:
    """Per customer: the highest seq and that event's time and type."""
    last = F.max_by(F.struct("seq", "event_time", "event_type"), "seq")
    return unique_events.groupBy("customer_id").agg(last.alias("_last")).select(
        "customer_id",
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.event_time").alias("last_event_time"),
        F.col("_last.event_type").alias("last_event_type"),
    )


def last_payment_fields(unique_events: DataFrame) -> DataFrame:
    """Per customer: latest non-null status and, independently, latest non-null amount."""
    return unique_events.groupBy("customer_id").agg(
        _latest_non_null(_status()).alias("payment_status"),
        _latest_non_null(_amount()).alias("payment_amount"),
    )


def level(failed_payments, last_is_failed):
    return F.when((failed_payments >= 2) | last_is_failed, F.lit("high")).otherwise(F.lit("normal"))


def alert_level(unique_events: DataFrame) -> DataFrame:
    """Per customer: failures, whether the last arrival is a failure, and the level."""
    return (
        unique_events.groupBy("customer_id")
        .agg(F.count_if(_failed()).cast("int").alias("failed_payments"), F.max_by(_failed(), "seq").alias("last_is_failed"))
        .withColumn("alert_level", level(F.col("failed_payments"), F.col("last_is_failed")))
    )


def customer_operations(unique_events: DataFrame) -> DataFrame:
    """The operational summary per customer over unique events, in one aggregate."""
    last = F.max_by(F.struct("event_time", "event_type", _failed().alias("failed")), "seq")
    agg = unique_events.groupBy("customer_id").agg(
        last.alias("_last"),
        _latest_non_null(_status()).alias("payment_status"),
        _latest_non_null(_amount()).alias("_amount"),
        F.count_if(_failed()).cast("int").alias("failed_payments"),
        F.count(F.lit(1)).alias("events_processed"),
    )
    return agg.select(
        "customer_id",
        F.col("_last.event_time").alias("last_event_time"),
        F.col("_last.event_type").alias("last_event_type"),
        "payment_status",
        whole_units(F.col("_amount")).alias("payment_amount"),
        "failed_payments",
        level(F.col("failed_payments"), F.col("_last.failed")).alias("alert_level"),
        "events_processed",
    )


def billing_alerts(unique_events: DataFrame) -> DataFrame:
    """One unresolved alert per unique failed payment."""
    return unique_events.where(_failed()).select(
        "event_id",
        "customer_id",
        F.lit(ALERT_TYPE).alias("alert_type"),
        alert_message(_amount()).alias("message"),
        F.col("event_time").alias("created_at"),
        F.lit(False).alias("resolved"),
    )


def merge_alerts(saved: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Saved alerts untouched (resolved flags included) plus new alerts whose id is absent."""
    saved = saved.select(*S.ALERT_COLUMNS)
    fresh = new_alerts.select(*S.ALERT_COLUMNS).join(saved.select("event_id"), "event_id", "left_anti")
    return saved.unionByName(fresh)


def merge_operations(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch summary into saved summaries (a full outer join on customer_id).

    Counters add up; last-event fields come from the batch; status and amount come
    from the batch unless null there; the level is high when the summed failures
    reach two, else the batch's level. Customers only in one side pass through.
    """
    s = saved.select(*[F.col(c).alias(f"s_{c}") for c in S.OPERATIONS_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in S.OPERATIONS_COLUMNS])
    j = s.join(b, F.col("s_customer_id") == F.col("b_customer_id"), "full_outer")
    in_batch = F.col("b_customer_id").isNotNull()
    failures = (F.coalesce(F.col("s_failed_payments"), F.lit(0)) + F.coalesce(F.col("b_failed_payments"), F.lit(0))).cast("int")

    def pick(column, from_batch):
        return F.when(in_batch, from_batch).otherwise(F.col(f"s_{column}")).alias(column)

    return j.select(
        F.coalesce(F.col("b_customer_id"), F.col("s_customer_id")).alias("customer_id"),
        pick("last_event_time", F.col("b_last_event_time")),
        pick("last_event_type", F.col("b_last_event_type")),
        pick("payment_status", F.coalesce(F.col("b_payment_status"), F.col("s_payment_status"))),
        pick("payment_amount", F.coalesce(F.col("b_payment_amount"), F.col("s_payment_amount"))),
        pick("failed_payments", failures),
        pick("alert_level", F.when(failures >= 2, F.lit("high")).otherwise(F.col("b_alert_level"))),
        pick(
            "events_processed",
            F.coalesce(F.col("s_events_processed"), F.lit(0)) + F.coalesce(F.col("b_events_processed"), F.lit(0)),
        ),
    )


def upsert_operations(saved: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert or replace summary rows by customer_id: a new row wins whole, nothing adds up."""
    new_rows = new_rows.select(*S.OPERATIONS_COLUMNS)
    kept = saved.select(*S.OPERATIONS_COLUMNS).join(new_rows.select("customer_id"), "customer_id", "left_anti")
    return new_rows.unionByName(kept)


def with_alert_counts(summaries: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each customer with a summary or an alert: the summary, and how many alerts there are and are open."""
    counts = alerts.groupBy("customer_id").agg(F.count("*").alias("alerts"), F.count_if(~F.col("resolved")).alias("open_alerts"))
    joined = summaries.select(*S.OPERATIONS_COLUMNS).join(counts, "customer_id", "full_outer")
    return joined.fillna(0, ["alerts", "open_alerts"])
