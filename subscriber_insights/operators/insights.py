"""Event insights over the archive: volume, payment failure rate and usage by service.

These count every stored row, redeliveries included, as the archive is the system
of record; compose :func:`first_arrivals` first for the unique-event variants.
All are single-pass hash aggregates with a map-side partial step, so a hot key
costs one partial row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_failed_payment, ratio


def _status():
    return F.col("payload.status")


def of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("event_type") == F.lit(event_type))


def event_volume(events: DataFrame) -> DataFrame:
    """Rows per event type."""
    return events.groupBy("event_type").agg(F.count("event_id").alias("events"))


def payment_failure_rate(events: DataFrame) -> DataFrame:
    """One row: payments, failed payments and their ratio; (0, null, 0.0) without payments."""
    failed = F.when(_status() == F.lit("failed"), F.lit(1)).otherwise(F.lit(0))
    return (
        of_type(events, "payment")
        .agg(F.count("event_id").alias("payments"), F.sum(failed).cast("bigint").alias("failed_payments"))
        .select("payments", "failed_payments", ratio(F.col("failed_payments"), F.col("payments")).alias("failure_rate"))
    )


def usage_by_service(events: DataFrame) -> DataFrame:
    """Per internet service at event time: mean GB per usage event and total minutes."""
    return (
        of_type(events, "usage")
        .groupBy(F.col("customer.internet_service").alias("internet_service"))
        .agg(F.avg("payload.data_gb").alias("average_data_gb"), F.sum("payload.minutes").alias("minutes"))
    )


def daily_event_volume(events: DataFrame) -> DataFrame:
    """Rows per calendar day of event time (session time zone, UTC in the jobs) and type."""
    return events.groupBy(F.to_date("event_time").alias("event_day"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def failure_rate_by_contract(events: DataFrame) -> DataFrame:
    """Payment failure rate per contract type of the paying customer."""
    failed = F.count_if(is_failed_payment(F.col("event_type"), _status()))
    return (
        of_type(events, "payment")
        .groupBy(F.col("customer.contract_type").alias("contract_type"))
        .agg(F.count(F.lit(1)).alias("payments"), failed.alias("failed_payments"))
        .withColumn("failure_rate", F.col("failed_payments") / F.col("payments"))
    )


def ranked(result: DataFrame, order: list, n: int | None = None) -> DataFrame:
    """Rows of a small result with `place` = rank from 1 in `order` (which must break ties).

    Results ranked here are bounded by the number of types or services, so one
    ordered partition is fine; with `n`, only the top rows are kept.
    """
    src = result.orderBy(*order)
    if n is not None:
        src = src.limit(n)
    w = Window.orderBy(*order)
    return src.select(F.row_number().over(w).cast("int").alias("place"), *result.columns)


def ranked_event_volume(volume: DataFrame) -> DataFrame:
    return ranked(volume, [F.col("events").desc(), F.col("event_type").asc()])


def ranked_usage(usage: DataFrame) -> DataFrame:
    return ranked(usage, [F.col("minutes").desc_nulls_last(), F.col("internet_service").asc_nulls_last()])


def insight_table(volume: DataFrame, failure: DataFrame, usage: DataFrame) -> DataFrame:
    """The three insights in one long table of (insight, item, measure, measure_value)."""
    v = volume.select(
        F.lit("event_volume").alias("insight"),
        F.col("event_type").alias("item"),
        F.lit("events").alias("measure"),
        F.col("events").cast("double").alias("measure_value"),
    )
    f = failure.select(
        F.lit("payment_failure_rate").alias("insight"),
        F.lit(None).cast("string").alias("item"),
        F.explode(
            F.array(
                F.struct(F.lit("payments").alias("m"), F.col("payments").cast("double").alias("x")),
                F.struct(F.lit("failed_payments").alias("m"), F.col("failed_payments").cast("double").alias("x")),
                F.struct(F.lit("failure_rate").alias("m"), F.col("failure_rate").cast("double").alias("x")),
            )
        ).alias("mx"),
    ).select("insight", "item", F.col("mx.m").alias("measure"), F.col("mx.x").alias("measure_value"))
    u = usage.select(
        F.lit("usage_by_service").alias("insight"),
        F.col("internet_service").alias("item"),
        F.explode(
            F.array(
                F.struct(F.lit("average_data_gb").alias("m"), F.col("average_data_gb").cast("double").alias("x")),
                F.struct(F.lit("minutes").alias("m"), F.col("minutes").cast("double").alias("x")),
            )
        ).alias("mx"),
    ).select("insight", "item", F.col("mx.m").alias("measure"), F.col("mx.x").alias("measure_value"))
    return v.unionByName(f).unionByName(u)


def insight_parts(events: DataFrame) -> DataFrame:
    """One small aggregate per (event_type, internet_service) that all three insights derive from.

    A single scan and shuffle of the history feed event volume, payment failure rate
    and usage by service; the result has a few dozen rows whatever the history size,
    which also makes it cheap streaming state.
    """
    failed = is_failed_payment(F.col("event_type"), _status())
    return events.groupBy("event_type", F.col("customer.internet_service").alias("internet_service")).agg(
        F.count("event_id").alias("events"),
        F.count_if(failed).alias("failed"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("payload.data_gb").alias("gb_sum"),
        F.count("payload.data_gb").alias("gb_count"),
        F.sum("payload.minutes").alias("minutes"),
    )


def insights_from_parts(parts: DataFrame) -> dict:
    """The three insights from :func:`insight_parts`, keyed by result name."""
    volume = parts.groupBy("event_type").agg(F.sum("events").cast("bigint").alias("events"))
    pay = parts.where(F.col("event_type") == "payment").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("payments"),
        F.sum("failed").cast("bigint").alias("failed_payments"),
    )
    failure = pay.select("payments", "failed_payments", ratio(F.col("failed_payments"), F.col("payments")).alias("failure_rate"))
    usage = (
        parts.where(F.col("event_type") == "usage")
        .groupBy("internet_service")
        .agg(F.sum("gb_sum").alias("gb_sum"), F.sum("gb_count").alias("gb_count"), F.sum("minutes").alias("minutes"))
        .select(
            "internet_service",
            F.when(F.col("gb_count") > 0, F.col("gb_sum") / F.col("gb_count")).alias("average_data_gb"),
            F.col("minutes").cast("bigint").alias("minutes"),
        )
    )
    return {"event_volume": volume, "payment_failure_rate": failure, "usage_by_service": usage}
