"""Building, flattening, filtering and encoding events.

Activity rows become events by joining the customer master (whose attributes are
copied into each event at build time) and wrapping type-specific fields into the
declared payload. Spark broadcasts the master only if its measured size is under the
session's threshold, and otherwise shuffles and splits skewed customers.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import format_instant, source_uuid


def enrich_activity(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Activity rows with the matching customer's stored attributes; unmatched rows drop out.

    `customers` is the output of `load_customers`.
    """
    dim = customers.select("customer_id", "contract_type", "internet_service", "payment_method", "tenure")
    return activity.join(dim, "customer_id", "inner").select(
        "activity_key",
        "customer_id",
        "activity_type",
        "occurred_at",
        "contract_type",
        "internet_service",
        "payment_method",
        "tenure",
        *[c for c in activity.columns if c not in ("activity_key", "customer_id", "activity_type", "occurred_at")],
    )


def _only(event_type: str, value):
    return F.when(F.col("activity_type") == F.lit(event_type), value)


def _buildable(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("activity_type").isin(*S.EVENT_TYPES))


def build_events(enriched: DataFrame) -> DataFrame:
    """Envelope events from enriched activity of a known type, with ids derived from the source key."""
    typ = F.col("activity_type")
    payload = F.struct(
        _only("usage", F.col("data_gb")).alias("data_gb"),
        _only("usage", F.col("minutes")).alias("minutes"),
        _only("invoice", F.col("invoice_ref")).alias("invoice_id"),
        F.when(typ.isin("invoice", "payment"), F.col("amount")).alias("amount"),
        F.when(typ.isin("invoice", "payment"), F.col("status")).alias("status"),
        _only("payment", F.col("payment_method")).alias("method"),
        F.when(typ.isin("support_call", "plan_change"), F.col("reason")).alias("reason"),
        _only("support_call", F.col("resolution_minutes")).alias("resolution_minutes"),
        _only("plan_change", F.col("internet_service")).alias("from_plan"),
        _only("plan_change", F.col("to_plan")).alias("to_plan"),
    ).cast(S.PAYLOAD)
    customer = F.struct(
        F.col("contract_type"),
        F.col("internet_service"),
        F.col("payment_method"),
        F.col("tenure").cast("bigint").alias("tenure_months"),
    ).cast(S.CUSTOMER)
    return _buildable(enriched).select(
        F.col("activity_key").alias("source_key"),
        source_uuid(F.col("activity_key")).alias("event_id"),
        F.col("occurred_at").alias("event_time"),
        F.col("activity_type").alias("event_type"),
        "customer_id",
        customer.alias("customer"),
        payload.alias("payload"),
    )


def unbuildable_activity(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Activity rows that cannot become events, with the reason: unknown type, else no customer.

    Rows of a known type are anti-joined with the master's ids, so no row is repeated
    whatever the master holds and no distinct or shuffle of the master is needed.
    """
    known = F.coalesce(F.col("activity_type").isin(*S.EVENT_TYPES), F.lit(False))
    bad_type = activity.where(~known).withColumn("reason", F.lit("event_type"))
    ids = customers.select("customer_id")
    no_customer = activity.where(known).join(ids, "customer_id", "left_anti").withColumn("reason", F.lit("customer_id"))
    return bad_type.unionByName(no_customer.select(*bad_type.columns))


def flatten_events(events: DataFrame) -> DataFrame:
    """Nested customer and payload fields as plain columns."""
    return events.select(
        "seq",
        "event_id",
        "event_time",
        "event_type",
        "customer_id",
        *[F.col(f"customer.{f.name}").alias(f.name) for f in S.CUSTOMER.fields],
        *[F.col(f"payload.{f.name}").alias(f.name) for f in S.PAYLOAD.fields],
    )


def cutoff_instant(cutoff) -> datetime:
    """An aware UTC datetime from a datetime or ISO text; naive values are UTC."""
    if isinstance(cutoff, str):
        text = cutoff.strip().replace("Z", "+00:00").replace("z", "+00:00")
        cutoff = datetime.fromisoformat(text)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    return cutoff.astimezone(timezone.utc)


def after_cutoff(events: DataFrame, cutoff) -> DataFrame:
    """Events strictly later than `cutoff`, compared as instants.

    On a daily archive the same bound also prunes whole `year=/month=/day=` directories
    before the cutoff's UTC date, so they are never listed or read.
    """
    instant = cutoff_instant(cutoff)
    kept = events.where(F.col("event_time") > F.lit(instant))
    if all(c in events.columns for c in ("year", "month", "day")):
        day = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
        kept = kept.where(day >= F.lit(instant.strftime("%Y-%m-%d")))
    return kept


def publish_events(events: DataFrame) -> DataFrame:
    """Events as keyed JSON messages: key = customer id text, value = the six envelope fields.

    Output is range-partitioned on (key, seq) and sorted within partitions, so each
    partition holds whole runs of keys in arrival order and a key spanning several
    partitions continues, in seq order, in the next one. A customer with a large share
    of all events is thereby split over several tasks by arrival position instead of
    landing in one. Nulls are written as JSON null so every key parses back.
    """
    value = F.to_json(
        F.struct(
            "event_id",
            format_instant(F.col("event_time")).alias("event_time"),
            "event_type",
            "customer_id",
            "customer",
            "payload",
        ),
        {"ignoreNullFields": "false"},
    )
    msgs = events.select("seq", F.col("customer_id").cast("string").alias("key"), value.alias("value"))
    return msgs.orderBy("key", "seq")
