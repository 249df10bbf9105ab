"""Declared schemas of the event envelope, the customer master and the state tables.

Every reader applies these schemas instead of inferring one, so a history in which
some payload field never occurs still exposes that field (as null).
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five event types a valid event may carry.
EVENT_TYPES = ("usage", "invoice", "payment", "support_call", "plan_change")

# Required keys of the customer object inside an event.
CUSTOMER_KEYS = ("contract_type", "internet_service", "payment_method", "tenure_months")

CUSTOMER = StructType(
    [
        StructField("contract_type", StringType()),
        StructField("internet_service", StringType()),
        StructField("payment_method", StringType()),
        StructField("tenure_months", LongType()),
    ]
)

PAYLOAD = StructType(
    [
        StructField("data_gb", DoubleType()),
        StructField("minutes", LongType()),
        StructField("invoice_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("status", StringType()),
        StructField("method", StringType()),
        StructField("reason", StringType()),
        StructField("resolution_minutes", LongType()),
        StructField("from_plan", StringType()),
        StructField("to_plan", StringType()),
    ]
)

# The six envelope fields, in wire order.
ENVELOPE_FIELDS = ("event_id", "event_time", "event_type", "customer_id", "customer", "payload")

# An archived event: the envelope plus `seq`, the arrival order of the delivery.
EVENT = StructType(
    [
        StructField("seq", LongType()),
        StructField("event_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("customer_id", LongType()),
        StructField("customer", CUSTOMER),
        StructField("payload", PAYLOAD),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENT.fields)

# An event in the daily archive: the event plus the zero-padded UTC date of event_time.
ARCHIVE = StructType(
    EVENT.fields + [StructField(name, StringType()) for name in ("year", "month", "day")]
)

CUSTOMER_MASTER = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("Tenure", IntegerType()),
        StructField("MonthlyCharges", DoubleType()),
        StructField("ContractType", StringType()),
        StructField("InternetService", StringType()),
        StructField("PaymentMethod", StringType()),
        StructField("TotalCharges", StringType()),
    ]
)

MESSAGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("msg_key", StringType()),
        StructField("body", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

ACTIVITY = StructType(
    [
        StructField("activity_key", LongType()),
        StructField("customer_id", LongType()),
        StructField("activity_type", StringType()),
        StructField("occurred_at", TimestampType()),
        StructField("data_gb", DoubleType()),
        StructField("minutes", LongType()),
        StructField("invoice_ref", StringType()),
        StructField("amount", DoubleType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("resolution_minutes", LongType()),
        StructField("to_plan", StringType()),
    ]
)

OPERATIONS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("last_event_time", TimestampType()),
        StructField("last_event_type", StringType()),
        StructField("payment_status", StringType()),
        StructField("payment_amount", DecimalType(10, 0)),
        StructField("failed_payments", IntegerType()),
        StructField("alert_level", StringType()),
        StructField("events_processed", LongType()),
    ]
)

OPERATIONS_COLUMNS = tuple(f.name for f in OPERATIONS.fields)

ALERT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("alert_type", StringType()),
        StructField("message", StringType()),
        StructField("created_at", TimestampType()),
        StructField("resolved", BooleanType()),
    ]
)

ALERT_COLUMNS = tuple(f.name for f in ALERT.fields)

LEDGER = StructType(
    [
        StructField("event_id", StringType()),
        StructField("processed_at", TimestampType()),
    ]
)

# The five segmentation features, in vector order.
FEATURES = ("tenure_months", "monthly_charge", "support_calls", "usage_gb", "failed_payments")

CENTROIDS = StructType(
    [StructField("segment", IntegerType())] + [StructField(f, DoubleType()) for f in FEATURES]
)

SEGMENT_SCORES = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("segment", IntegerType()),
        StructField("scored_at", TimestampType()),
    ]
)

# Raw serving table of unparsed messages.
RAW_EVENTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
