"""Checks of the operational tables against the archived history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_failed_payment


def audit_operations(events: DataFrame, ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Event ids on which archive, ledger and alerts disagree: event_id, issue, customer_id.

    `skipped`: never applied, though a later event of the same customer was.
    `not_archived`: applied, but not in the archive. `alert_missing`: an applied failed
    payment without an alert. `alert_unfounded`: an alert that no failed payment explains.

    The three tables are folded by event id in one aggregate, so copies combine before the
    shuffle; only ids in doubt meet their customer's last applied position.
    """
    failed = is_failed_payment(F.col("event_type"), F.col("payload.status"))
    seen = events.select("event_id", F.struct("seq", "customer_id", failed.alias("failed")).alias("first"))
    seen = seen.unionByName(ledger.select("event_id", F.lit(True).alias("applied")), allowMissingColumns=True)
    alerted = alerts.select("event_id", F.lit(True).alias("alerted"), F.col("customer_id").alias("alert_customer"))
    seen = seen.unionByName(alerted, allowMissingColumns=True)
    flag = lambda name: F.coalesce(F.bool_or(name), F.lit(False)).alias(name)
    ids = seen.groupBy("event_id").agg(
        F.min("first").alias("first"), flag("applied"), flag("alerted"), F.min("alert_customer").alias("alert_customer")
    )
    ids = ids.select(
        "event_id", "applied", "alerted", "first.seq",
        F.coalesce("first.customer_id", "alert_customer").alias("customer_id"),
        F.col("first").isNotNull().alias("archived"),
        F.coalesce("first.failed", F.lit(False)).alias("failed"),
    )
    reached = ids.where("archived and applied").groupBy("customer_id").agg(F.max("seq").alias("reached"))
    doubtful = ids.where("archived != applied or failed != alerted").join(reached, "customer_id", "left")
    issues = {
        "skipped": "archived and not applied and seq < reached",
        "not_archived": "applied and not archived",
        "alert_missing": "failed and applied and not alerted",
        "alert_unfounded": "alerted and not failed",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(rule), name) for name, rule in issues.items()]))
    return doubtful.select("event_id", F.explode(found).alias("issue"), "customer_id")
