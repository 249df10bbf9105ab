"""Risk that a payment fails, learned from past payments whose outcome is known.

The model is a logistic regression over the customer's attributes, the amount and how often
the customer's payments failed before. A payment never counts towards its own customer's
record: records are kept in folds, and a learned payment sees the other folds only.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_failed_payment

FOLDS = 5
#: The overall failure rate counts as much as this many payments of a customer.
PRIOR_PAYMENTS = 20
CATEGORIES = ("contract_type", "internet_service", "payment_method")
INPUTS = (*CATEGORIES, "tenure", "amount", "record")


def attributes(customer: Column, amount: Column) -> list[Column]:
    """What a risk may depend on besides the customer's record; null where it is unknown.

    Spellings that differ in case or outer blanks are one category. Months and amounts are
    taken as logarithms, with negative values as 0 and endless ones cut to a finite number.
    """
    log = lambda value: F.log1p(F.greatest(F.least(value.cast("double"), F.lit(1e12)), F.lit(0.0)))
    return [
        *(F.lower(F.trim(customer[name])).alias(name) for name in CATEGORIES),
        log(customer["tenure_months"]).alias("tenure"),
        log(amount).alias("amount"),
    ]


def payment_outcomes(unique_events: DataFrame) -> DataFrame:
    """Payments with a status: their attributes and whether they failed."""
    status = F.col("payload.status")
    return unique_events.where((F.col("event_type") == "payment") & status.isNotNull()).select(
        "event_id", "customer_id", "event_time", is_failed_payment(F.col("event_type"), status).alias("failed"),
        *attributes(F.col("customer"), F.col("payload.amount")),
    )


def current_attributes(unique_events: DataFrame) -> DataFrame:
    """Each customer's attributes in the event that arrived last, and the last amount paid or due."""
    amount = F.when(F.col("event_type") == "payment", F.col("payload.amount"))
    last = unique_events.groupBy("customer_id").agg(
        F.max_by("customer", "seq").alias("customer"), F.max_by(amount, F.when(amount.isNotNull(), F.col("seq"))).alias("paid")
    )
    return last.select("customer_id", *attributes(F.col("customer"), F.col("paid")))


def _fold() -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(FOLDS)).cast("int")


def customer_records(learned: DataFrame) -> DataFrame:
    """Per customer, the payments and failures in each fold of the learned payments."""
    fold, failed = _fold(), F.col("failed")
    return learned.groupBy("customer_id").agg(
        F.array(*(F.count_if(fold == k) for k in range(FOLDS))).alias("payments"),
        F.array(*(F.count_if((fold == k) & failed) for k in range(FOLDS))).alias("failures"),
    )


def with_record(rows: DataFrame, records: DataFrame, rate: float, own_fold: bool = False) -> DataFrame:
    """Add `record`: the log odds of failing by the customer's record, drawn towards `rate`.

    `own_fold` leaves out the fold that the row itself belongs to. Customers without a record
    get the log odds of `rate`.
    """

    def total(name: str) -> Column:
        counts = F.aggregate(name, F.lit(0).cast("bigint"), lambda a, b: a + b)
        return F.coalesce(counts - F.get(name, _fold()) if own_fold else counts, F.lit(0))

    share = (total("failures") + PRIOR_PAYMENTS * rate) / (total("payments") + PRIOR_PAYMENTS)
    joined = rows.join(records, "customer_id", "left")
    return joined.withColumn("record", F.log(share / (1 - share))).drop("payments", "failures")


def fit_risk(learned: DataFrame, rate: float) -> PipelineModel:
    """Fit the model to payments with their record.

    One payment of each outcome without known attributes, together of weight 1, is added, so
    that a history without failures, without successes or without any payment gives a model too.
    """
    known = learned.select(*INPUTS, F.col("failed").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    added = learned.sparkSession.createDataFrame([(1.0, rate), (0.0, 1 - rate)], "label double, weight double")
    unknown = math.log(rate / (1 - rate))
    rows = known.unionByName(added.withColumn("record", F.lit(unknown)), allowMissingColumns=True)
    stages = [
        FeatureHasher(inputCols=list(INPUTS), outputCol="features", numFeatures=1024),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(rows)


def with_risk(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `risk`, the estimated probability of failing; never null."""
    scored = model.transform(rows).withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "risk")


def log_loss(outcomes: DataFrame, rate: float) -> DataFrame:
    """One row: payments, the mean log loss of their risks, and that of giving each the same `rate`."""

    def loss(risk: Column) -> Column:
        bounded = F.greatest(F.least(risk, F.lit(1 - 1e-15)), F.lit(1e-15))
        return F.avg(-F.log(F.when(F.col("failed"), bounded).otherwise(1 - bounded)))

    return outcomes.agg(
        F.count("*").alias("payments"), loss(F.col("risk")).alias("log_loss"), loss(F.lit(rate)).alias("log_loss_of_rate")
    )
