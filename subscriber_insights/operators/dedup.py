"""Delivery-level operators: first arrivals, replays, lateness and the processed ledger.

The archive stores every delivery. `seq` is the arrival order; rows with equal `seq`
are copies of one delivery, and a re-send of an event id arrives at a later `seq`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_arrivals(events: DataFrame, key: str = "event_id", order: str = "seq") -> DataFrame:
    """One row per `key`: the delivery with the lowest `order` (first arrival wins).

    Planned as `row_number() = 1` over the key, which Spark turns into a partial
    group limit before the shuffle and a final one after it, so a key that was
    redelivered many times costs at most one row per map task on the wire.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return events.withColumn("_arrival", F.row_number().over(w)).where("_arrival = 1").drop("_arrival")


def replayed_events(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: deliveries, distinct seqs, first and last seq.

    Spark first reduces the rows to distinct (event_id, seq) pairs, then shuffles those by
    `event_id`; both steps combine map-side.
    """
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("seq").alias("distinct_seqs"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_arrivals(unique_events: DataFrame, seq_span: int = 1 << 24) -> DataFrame:
    """Events that arrived after a later-dated event of the same customer, and by how much.

    `newest` is the greatest event_time among the customer's earlier arrivals. A plain
    running max over a window partitioned by customer would put a hot customer's whole
    history in one task, so the prefix max is computed in two levels: within buckets of
    `seq_span` consecutive arrival positions per customer, and across each customer's
    bucket maxima, which are few.
    """
    u = unique_events.select(
        "event_id", "customer_id", "seq", "event_time", F.floor(F.col("seq") / F.lit(seq_span)).alias("_bucket")
    )
    bucket = Window.partitionBy("customer_id", "_bucket").orderBy("seq")
    # Both window columns share one exchange on (customer_id, _bucket); the bucket
    # summary below is taken from the same exchange, so the events are deduplicated
    # and shuffled once.
    w = u.withColumn(
        "_prev_in_bucket", F.max("event_time").over(bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "_bucket_max", F.max("event_time").over(bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    earlier = Window.partitionBy("customer_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        w.select("customer_id", "_bucket", "_bucket_max")
        .dropDuplicates(["customer_id", "_bucket"])
        .select("customer_id", "_bucket", F.max("_bucket_max").over(earlier).alias("_prev_buckets"))
    )
    newest = F.greatest(F.col("_prev_in_bucket"), F.col("_prev_buckets"))
    return (
        w.join(prefix, ["customer_id", "_bucket"])
        .withColumn("_newest", newest)
        .where(F.col("event_time") < F.col("_newest"))
        .select(
            "event_id",
            "customer_id",
            "seq",
            "event_time",
            ((F.unix_micros("_newest") - F.unix_micros("event_time")) / F.lit(1_000_000.0)).alias(
                "lateness_seconds"
            ),
        )
    )


def unprocessed_events(unique_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unique events whose id is not in the processed ledger (ids compare as exact text)."""
    return unique_events.join(ledger.select("event_id"), "event_id", "left_anti")


def ledger_entries(applied: DataFrame, processed_at) -> DataFrame:
    """Ledger rows recording the applied event ids at `processed_at`."""
    return applied.select("event_id", F.lit(processed_at).cast("timestamp").alias("processed_at"))
