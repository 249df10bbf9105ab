"""Dashboard reads over the serving tables: headline numbers and top-ten lists.

Top-ten lists are `ORDER BY ... LIMIT`, planned as a per-task top-k followed by a
merge of at most k rows per task; ranks are numbered on those few rows only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_customers(operations: DataFrame) -> DataFrame:
    """Customers with a summary row (every customer ever seen)."""
    return operations.agg(F.count(F.lit(1)).alias("customers"))


def events_processed_total(operations: DataFrame) -> DataFrame:
    """Deduplicated events applied, 0 for an empty table."""
    return operations.agg(F.coalesce(F.sum("events_processed"), F.lit(0)).cast("bigint").alias("events"))


def open_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(~F.col("resolved"))


def open_alert_count(alerts: DataFrame) -> DataFrame:
    """Unresolved alerts, under the dashboard's metric name `failed_payments`."""
    return open_alerts(alerts).agg(F.count(F.lit(1)).alias("failed_payments"))


def overview_kpis(operations: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: customers, events and open failed-payment alerts.

    Both tables feed one global aggregate through a tagged union, so the three
    numbers come from a single pass without joining two one-row results.
    """
    rows = operations.select(
        F.lit(True).alias("_summary"), "events_processed", F.lit(None).cast("boolean").alias("resolved")
    ).unionByName(
        alerts.select(F.lit(False).alias("_summary"), F.lit(None).cast("bigint").alias("events_processed"), "resolved")
    )
    return rows.agg(
        F.count_if(F.col("_summary")).alias("customers"),
        F.coalesce(F.sum("events_processed"), F.lit(0)).cast("bigint").alias("events"),
        F.count_if(~F.col("_summary") & ~F.col("resolved")).alias("failed_payments"),
    )


def preview(df: DataFrame, n: int = 10, order: list | None = None) -> DataFrame:
    """The first `n` rows of a table in `order` (which must break ties), or any `n` rows without one."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def top(df: DataFrame, order: list, columns: list, n: int = 10) -> DataFrame:
    """The first `n` rows in `order` (which must break ties), with `place` from 1."""
    kept = preview(df, n, order)
    w = Window.orderBy(*order)
    return kept.select(F.row_number().over(w).cast("int").alias("place"), *columns)


def recent_customers(operations: DataFrame, n: int = 10) -> DataFrame:
    return top(
        operations,
        [F.col("last_event_time").desc_nulls_last(), F.col("customer_id").asc()],
        ["customer_id", "last_event_type", "last_event_time"],
        n,
    )


def recent_open_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    return top(
        open_alerts(alerts),
        [F.col("created_at").desc(), F.col("event_id").asc()],
        ["event_id", "customer_id", "alert_type", "message", "created_at"],
        n,
    )


def alert_preview(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Newest alerts whether resolved or not, as an inspection listing shows them."""
    return top(
        alerts,
        [F.col("created_at").desc(), F.col("event_id").asc()],
        ["event_id", "customer_id", "message", "created_at", "resolved"],
        n,
    )


def latest_segments(scores: DataFrame, n: int = 10) -> DataFrame:
    return top(
        scores,
        [F.col("scored_at").desc(), F.col("customer_id").asc()],
        ["customer_id", "segment", "scored_at"],
        n,
    )
