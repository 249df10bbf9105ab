"""Erasing customers on request from everything the platform stores about them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..session import run_dir
from ..sources import files
from ..sources.archive import DailyArchive
from ..sources.versions import PartedTables
from .jobs import Serving

#: Serving tables with a row or more per customer.
SERVED = ("customer_operations", "billing_alerts", "customer_segment_scores", "customer_payment_risk")
QUARANTINE = "seq bigint, body string, reason string"


def mentions(text: Column, customer_ids: list[int]) -> Column:
    """Whether one of the ids stands in the text as a number of its own, not inside a longer one."""
    numbers = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.concat(numbers("[0-9]+"), numbers("(?<![0-9])-[0-9]+"))
    return F.coalesce(F.exists(found, lambda x: x.isin(*map(str, customer_ids))), F.lit(False))


def stored_rows(customer_ids: list[int]) -> dict[str, tuple]:
    """Per stored table its schema and the condition of the rows that belong to the customers.

    Raw messages may be defective, so they belong to a customer whose id stands anywhere in them.
    """
    own = F.col("customer_id").isin(*customer_ids)
    return {
        "customer_master": (S.CUSTOMER_MASTER, F.col("CustomerID").isin(*customer_ids)),
        "event_messages": (S.MESSAGE, mentions(F.col("msg_key"), customer_ids) | mentions(F.col("body"), customer_ids)),
        "activity_feed": (S.ACTIVITY, own),
        "operations_state": (S.OPERATIONS, own),
        "alert_state": (S.ALERT, own),
        "published_messages": (S.RAW_EVENTS, F.col("key").isin(*map(str, customer_ids))),
        "quarantined_messages": (QUARANTINE, mentions(F.col("body"), customer_ids)),
    }


def _unpublish(spark: SparkSession, serving: Serving, customer_ids: list[int]) -> None:
    """Publish the serving tables that hold one of the customers again, without them."""
    own = F.coalesce(F.col("customer_id").isin(*customer_ids), F.lit(False))
    for table in SERVED:
        found = serving.find(spark, table)
        if found is not None and not found.where(own).isEmpty():
            rest = run_dir(spark, f"rest-of-{table}")
            found.where(~own).write.parquet(rest)
            serving.publish(spark.read.schema(found.schema).parquet(rest), table)
            files.remove_own(spark, rest)


def erase_customers(archive: DailyArchive, store: PartedTables, serving: Serving, customer_ids: Iterable[int]) -> DataFrame:
    """Remove the customers from the archive, the stored tables and the serving tables.

    Returns, for the archive and each of the five source and state tables, the rows removed and the rows
    it holds afterwards. Rows without a customer id stay. Processed event ids stay too, so a
    replay does not bring the customers back. The archive switches at once, and so do all other
    stored tables together; after a stop in between, a second run does the rest.
    """
    spark, customer_ids = store.spark, sorted({*customer_ids})
    tables = stored_rows(customer_ids)
    removed = {"event_archive": archive.remove(F.col("customer_id").isin(*customer_ids)), **store.remove(tables)}
    _unpublish(spark, serving, customer_ids)
    reported = [x for x in removed if x not in ("published_messages", "quarantined_messages")]
    kept = {x: (archive.events() if x == "event_archive" else store.read(x, tables[x][0])).count() for x in reported}
    return spark.createDataFrame([(x, removed[x], kept[x]) for x in reported], "table_name string, removed bigint, kept bigint")
