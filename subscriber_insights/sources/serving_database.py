"""Customer summaries, failed-payment alerts and processed event ids kept in a relational database.

Spark writes each batch's changes to staging tables, in parallel. One transaction then merges
them into the three keyed tables, so a batch counts wholly or not at all, and a batch that is
repeated after a stop finds its event ids there and changes nothing. What a batch reads and
writes follows its own size, not that of the history.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import dedup, operations
from ..session import run_dir
from . import files

TABLES = {
    "customer_operations": "customer_id BIGINT PRIMARY KEY, last_event_time TIMESTAMP NULL, last_event_type VARCHAR(64), "
    "payment_status VARCHAR(255), payment_amount DECIMAL(10, 0), failed_payments INTEGER, alert_level VARCHAR(16), "
    "events_processed BIGINT",
    "billing_alerts": "event_id VARCHAR(64) PRIMARY KEY, customer_id BIGINT, alert_type VARCHAR(64), message VARCHAR(255), "
    "created_at TIMESTAMP NULL, resolved BOOLEAN",
    "processed_events": "event_id VARCHAR(64) PRIMARY KEY, processed_at TIMESTAMP NULL",
}


def insert_absent(table: str, columns: tuple[str, ...], key: str) -> str:
    """SQL that adds the staged rows whose key the table does not hold yet."""
    names, staged = ", ".join(columns), ", ".join(f"s.{x}" for x in columns)
    known = f"SELECT 1 FROM {table} t WHERE t.{key} = s.{key}"
    return f"INSERT INTO {table} ({names}) SELECT {staged} FROM staged_{table} s WHERE NOT EXISTS ({known})"


MERGE = (
    "DELETE FROM customer_operations WHERE customer_id IN (SELECT customer_id FROM staged_customer_operations)",
    insert_absent("customer_operations", S.OPERATIONS_COLUMNS, "customer_id"),
    insert_absent("billing_alerts", S.ALERT_COLUMNS, "event_id"),
    insert_absent("processed_events", tuple(S.LEDGER.fieldNames()), "event_id"),
)
UNKNOWN = "SELECT s.event_id FROM staged_arrivals s WHERE NOT EXISTS (SELECT 1 FROM processed_events p WHERE p.event_id = s.event_id)"
CHANGED = "SELECT c.* FROM customer_operations c WHERE EXISTS (SELECT 1 FROM staged_customers s WHERE s.customer_id = c.customer_id)"


class ServingDatabase:
    """The three tables at `jdbc_url`. One job at a time may apply events to them.

    `properties` are those of Spark's JDBC source and must name the `driver` class. `connect`
    replaces the way a connection for the transaction is opened.
    """

    def __init__(self, spark: SparkSession, jdbc_url: str, properties: dict[str, str], connect: Callable | None = None):
        self.spark, self.url, self.properties = spark, jdbc_url, properties
        self.connect = connect or self._connect

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        options = jvm.java.util.Properties()
        for name, value in self.properties.items():
            options.setProperty(name, value)
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        driver = loader.loadClass(self.properties["driver"]).getDeclaredConstructor([]).newInstance([])
        return driver.connect(self.url, options)

    def together(self, statements) -> None:
        """Run the statements in one transaction; if one fails, none counts."""
        connection = self.connect()
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def create_tables(self) -> None:
        """Create the keyed tables that do not exist yet."""
        self.together(f"CREATE TABLE IF NOT EXISTS {name} ({columns})" for name, columns in TABLES.items())

    def _stage(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").jdbc(self.url, f"staged_{name}", properties=self.properties)

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) found", properties=self.properties)

    def apply(self, events: DataFrame, processed_at: datetime) -> None:
        """Apply each event whose id the database does not hold yet, once.

        Alerts that are there stay as they are, with the resolved flag that staff may have set.
        """
        path = run_dir(self.spark, "database-batch")
        dedup.first_arrivals(events).write.parquet(f"{path}/arrivals")
        arrivals = self.spark.read.schema(S.EVENT).parquet(f"{path}/arrivals")
        self._stage(arrivals.select("event_id"), "arrivals")
        arrivals.join(self._query(UNKNOWN), "event_id", "left_semi").write.parquet(f"{path}/new")
        new = self.spark.read.schema(S.EVENT).parquet(f"{path}/new")
        if not new.isEmpty():
            self._stage(new.select("customer_id").distinct(), "customers")
            self._stage(operations.merge_operations(self._query(CHANGED), operations.customer_operations(new)), "customer_operations")
            self._stage(operations.billing_alerts(new), "billing_alerts")
            self._stage(dedup.ledger_entries(new, processed_at), "processed_events")
            self.together(MERGE)
        files.remove_own(self.spark, path)
