"""Billing reports: monthly amounts per customer, unpaid invoices, and the work list of open alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import shortest_double_text


def monthly_billing(unique_events: DataFrame) -> DataFrame:
    """Amounts invoiced, paid and failed per customer and UTC month of the event time."""
    typ, status = F.col("event_type"), F.col("payload.status")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("payload.amount"))), F.lit(0.0))
    month = F.trunc(F.col("event_time").cast("date"), "month").alias("month")
    return unique_events.where(typ.isin("invoice", "payment")).groupBy("customer_id", month).agg(
        total(typ == "invoice").alias("invoiced"),
        total((typ == "payment") & (status == "paid")).alias("paid"),
        total((typ == "payment") & (status == "failed")).alias("failed"),
    )


def next_payments(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Per customer and alert time, the earliest payment strictly later: customer_id, created_at, paid_at.

    The later payment is sought within the alert's own day first, then among the first
    payments of later days, so no task holds more than a customer's day or one row per day.
    Times without a later payment give no row.
    """
    paid = events.where("event_type = 'payment' and payload.status = 'paid'")
    times = paid.select("customer_id", F.col("event_time").alias("at"), F.col("event_time").alias("paid"))
    asked = alerts.select("customer_id", F.col("created_at").alias("at"), F.lit(None).cast("timestamp").alias("paid"))
    times = times.unionByName(asked).groupBy("customer_id", "at").agg(
        F.min("paid").alias("paid"), F.bool_or(F.col("paid").isNull()).alias("asked")
    )
    times = times.withColumn("day", F.unix_date(F.col("at").cast("date")))

    def later(keys, order):
        # Descending, so that each row adds to the minimum instead of starting it anew.
        frame = Window.partitionBy(*keys).orderBy(order.desc()).rangeBetween(Window.unboundedPreceding, -1)
        return F.min("paid").over(frame)

    same_day = times.withColumn("same_day", later(["customer_id", "day"], F.unix_micros("at"))).where("asked")
    days = times.groupBy("customer_id", "day").agg(F.min("paid").alias("paid"))
    days = days.select("customer_id", "day", later(["customer_id"], F.col("day")).alias("later_day"))
    found = same_day.join(days, ["customer_id", "day"]).withColumn("paid_at", F.coalesce("same_day", "later_day"))
    return found.where("paid_at is not null").select("customer_id", F.col("at").alias("created_at"), "paid_at")


def alert_worklist(alerts: DataFrame, events: DataFrame, assigned: DataFrame) -> DataFrame:
    """Every open alert with the customer's next payment after it and the customer's segment, if any."""
    unresolved = alerts.where("not resolved").select("event_id", "customer_id", "message", "created_at")
    return (
        unresolved.join(next_payments(unresolved, events), ["customer_id", "created_at"], "left")
        .join(assigned.select("customer_id", "segment"), "customer_id", "left")
        .select("event_id", "customer_id", "message", "created_at", "paid_at", "segment")
    )


def cents(amount: Column) -> Column:
    """An amount rounded to cents by its decimal text, halves away from zero; null unless positive."""
    rounded = F.round(shortest_double_text(amount).try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)")
    return F.when(rounded > 0, rounded)


def unpaid_invoices(unique_events: DataFrame) -> DataFrame:
    """Invoices that the customer's payments don't cover yet, with the open amount.

    All money paid covers the invoices in order of time, each in full before the next. What
    was invoiced up to each invoice is summed within days and over each customer's days,
    so a customer with very many invoices is spread over tasks.
    """
    money = unique_events.select(
        "event_id", "customer_id", "event_type", F.col("payload.invoice_id").alias("invoice_id"), "event_time",
        F.col("payload.status").alias("status"), cents(F.col("payload.amount")).alias("amount"),
    ).where("amount is not null")
    wide = F.col("amount").cast("decimal(38,2)")
    paid = money.where("event_type = 'payment' and status = 'paid'").groupBy("customer_id").agg(F.sum(wide).alias("paid"))
    invoices = money.where("event_type = 'invoice'").withColumn("day", F.to_date("event_time"))
    days = invoices.groupBy("customer_id", "day").agg(F.sum(wide).alias("total"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    owed = invoices.withColumn("today", F.sum(wide).over(so_far)).join(days, ["customer_id", "day"]).join(paid, "customer_id", "left")
    missing = F.col("before") + F.col("today") - F.coalesce(F.col("paid"), F.lit(0))
    return owed.where(missing > 0).select(
        "event_id", "customer_id", "invoice_id", F.col("event_time").alias("invoiced_at"), "amount",
        F.least(F.col("amount"), missing).cast("decimal(18,2)").alias("open_amount"),
    )
