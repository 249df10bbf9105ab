"""Whole batch jobs with explicit inputs and outputs, as a scheduler would run them.

Each job reads its inputs with declared schemas, computes with the operators, and
writes its outputs whole. Paths, serving-table targets, cutoff and clock are
arguments; nothing is read from the environment.
"""

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import dedup, envelope, insights, operations, overview as dashboard, payment_risk, segmentation, validation
from ..session import run_dir
from ..sources import files, sinks, tables
from ..sources.versions import PartedTables

log = logging.getLogger(__name__)


@dataclass
class Serving:
    """Where serving tables go: a JDBC database, or Parquet folders named after the tables under `root`."""

    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)
    root: str | None = None

    def location(self, table: str) -> str | None:
        return f"{self.root}/{table}" if self.root else None

    def _where(self, table: str) -> dict:
        return {"jdbc_url": self.jdbc_url, "properties": self.properties, "location": self.location(table)}

    def publish(self, df: DataFrame, table: str) -> None:
        sinks.publish_table(df, table, **self._where(table))

    def read(self, spark: SparkSession, table: str, schema) -> DataFrame:
        return sinks.read_serving_table(spark, table, schema, **self._where(table))

    def find(self, spark: SparkSession, table: str) -> DataFrame | None:
        return sinks.find_serving_table(spark, table, **self._where(table))


def run_timestamp() -> datetime:
    """The run's timestamp, shared by every row a run stamps."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def batch_insights(spark: SparkSession, history: DataFrame, snapshot_root: str, serving: Serving) -> DataFrame:
    """Event volume, payment failure rate and usage by service from the whole history.

    The history is scanned once into a small (event_type, internet_service) aggregate,
    which is saved; the three results derive from it, are written as snapshots, and each
    serving table is published from the snapshot just written.
    """
    parts_path = f"{snapshot_root}/_insight_parts"
    insights.insight_parts(history).repartition(1).write.mode("overwrite").parquet(parts_path)
    results = insights.insights_from_parts(spark.read.parquet(parts_path))
    published = {}
    for name, df in results.items():
        path = f"{snapshot_root}/{name}"
        sinks.write_snapshot(df, path, partitions=1)
        snap = spark.read.parquet(path)
        serving.publish(snap, f"analytics_{name}")
        published[name] = snap
    return insights.insight_table(
        published["event_volume"], published["payment_failure_rate"], published["usage_by_service"]
    )


def train_segmenter(
    spark: SparkSession,
    history: DataFrame,
    model_path: str,
    snapshot_path: str,
    serving: Serving,
    as_of: datetime | None = None,
    k: int = 4,
    seed: int = 42,
) -> tuple[DataFrame, float]:
    """Fit k segments on every customer's features, report the silhouette, save and publish.

    Features are written once to the shared folder and read back, so the fit's
    iterations, the evaluation and the scoring reuse them instead of re-aggregating
    the history (and survive the loss of an executor's cached blocks).
    """
    as_of = as_of or run_timestamp()
    feature_path = f"{snapshot_path}_features"
    segmentation.customer_features(history).write.mode("overwrite").parquet(feature_path)
    features = spark.read.parquet(feature_path)
    model = segmentation.fit_segmenter(features, k=k, seed=seed)
    score = segmentation.model_silhouette(model, features)
    log.warning("segmentation silhouette: %.4f", score)
    model.write().overwrite().save(model_path)
    scores = model.transform(features).select(
        "customer_id",
        F.col("prediction").cast("int").alias("segment"),
        F.lit(as_of).cast("timestamp").alias("scored_at"),
    )
    sinks.write_snapshot(scores, snapshot_path)
    published = spark.read.parquet(snapshot_path)
    serving.publish(published, "customer_segment_scores")
    return published, score


def choose_segment_count(
    spark: SparkSession, history: DataFrame, feature_path: str, ks=range(2, 9), seed: int = 42
) -> DataFrame:
    """Fit the segmentation for several segment counts and report each: centres, sizes and silhouette.

    Features are computed once and stored at `feature_path`; every fit and measure reads them
    there. A count above the number of distinct vectors is left out. Sizes and silhouette
    follow from the returned centres, and a centre that is nearest to nobody has size 0.
    """
    segmentation.customer_features(history).write.parquet(feature_path)
    features = spark.read.parquet(feature_path)
    ks = sorted({*ks})
    distinct = features.select(*S.FEATURES).distinct().limit(max(ks, default=0)).count()
    rows = []
    for k in (k for k in ks if k <= distinct):
        centres = segmentation.model_centres(segmentation.fit_segmenter(features, k=k, seed=seed))
        assigned = segmentation.assign_segments(features, centres)
        sizes = {x["segment"]: x["count"] for x in assigned.groupBy("segment").count().collect()}
        score = segmentation.silhouette(features, assigned).first()[0]
        rows += [(k, segment, sizes.get(segment, 0), score, *centre) for segment, centre in centres]
    measured = ", ".join(f"{name} double" for name in S.FEATURES)
    return spark.createDataFrame(rows, f"k int, segment int, customers bigint, silhouette double, {measured}")


def score_new_activity(
    spark: SparkSession,
    history: DataFrame,
    centroids,
    snapshot_path: str,
    serving: Serving,
    cutoff="2026-09-15T10:00:00Z",
    as_of: datetime | None = None,
) -> DataFrame:
    """Score customers from events after `cutoff` with the saved centres; replace the scores.

    `centroids` is the saved centre table, or centres from `segmentation.saved_model_centres`.

    Customers with no later event get no row, and the serving table is replaced whole,
    so they drop out of it.
    """
    as_of = as_of or run_timestamp()
    recent = envelope.after_cutoff(history, cutoff)
    features = segmentation.customer_features(recent)
    centres = centroids if isinstance(centroids, list) else segmentation.load_centres(centroids)
    scores = segmentation.segment_scores(segmentation.assign_segments(features, centres), as_of)
    sinks.write_snapshot(scores, snapshot_path)
    published = spark.read.parquet(snapshot_path)
    serving.publish(published, "customer_segment_scores")
    return published


def predict_failed_payments(
    history: DataFrame, model_path: str, output: str, serving: Serving, cutoff="2026-09-15T10:00:00Z", as_of: datetime | None = None
) -> DataFrame:
    """Learn from payments up to `cutoff` which ones fail, test it on later ones, and rate every customer.

    Returns the later payments with their risk. `output` must be a new folder: it receives
    `payments/` (each payment's attributes and outcome, which every step reads), `risks/` (what is
    returned) and `quality/` (the log loss of the risks beside that of the plain failure rate).
    The model replaces the one at `model_path`, and the serving table `customer_payment_risk`
    gets the risk of each customer's next payment. Later outcomes change no risk.
    """
    spark, instant = history.sparkSession, F.lit(envelope.cutoff_instant(cutoff))
    unique = dedup.first_arrivals(history)
    payment_risk.payment_outcomes(unique).write.parquet(f"{output}/payments")
    payments = spark.read.parquet(f"{output}/payments")
    learned = payments.where(F.col("event_time") <= instant)
    known, failed = learned.agg(F.count("*"), F.count_if("failed")).first()
    rate = (failed + 0.5) / (known + 1)

    records = payment_risk.customer_records(learned)
    model = payment_risk.fit_risk(payment_risk.with_record(learned, records, rate, own_fold=True), rate)
    model.write().overwrite().save(model_path)

    later = payment_risk.with_record(payments.where(F.col("event_time") > instant), records, rate)
    risks = payment_risk.with_risk(later, model).select("event_id", "customer_id", "failed", "risk")
    risks.write.parquet(f"{output}/risks")
    risks = spark.read.parquet(f"{output}/risks")
    payment_risk.log_loss(risks, failed / known if known else rate).write.parquet(f"{output}/quality")
    quality = spark.read.parquet(f"{output}/quality").first()
    log.warning("failed payments: log loss %s, of the plain rate %s", quality.log_loss, quality.log_loss_of_rate)

    customers = payment_risk.with_record(payment_risk.current_attributes(unique), records, rate)
    rated_at = F.lit(as_of or run_timestamp()).cast("timestamp").alias("rated_at")
    serving.publish(payment_risk.with_risk(customers, model).select("customer_id", "risk", rated_at), "customer_payment_risk")
    return risks


def ingest(messages: DataFrame, published_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw messages; publish accepted events keyed by customer, quarantine the rest.

    Each body is parsed, checked and typed once, into a table in the shared folder that both
    outputs are read from and that is removed afterwards. Published events are range-laid
    out by (key, seq), so a customer's events are contiguous and in arrival order and a hot
    customer spans several tasks; rejects keep seq, body and the first failing check.
    """
    spark = messages.sparkSession
    checked_path = run_dir(spark, "checked-messages")
    validation.checked_messages(messages).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    accepted = checked.where("event IS NOT NULL").select("seq", F.col("event.customer_id").cast("string").alias("key"), "event.*")
    accepted.orderBy("key", "seq").write.mode("overwrite").parquet(published_path)
    validation.rejected(checked).write.mode("overwrite").parquet(quarantine_path)
    files.remove_own(spark, checked_path)
    return spark.read.parquet(published_path)


def build_events(activity: DataFrame, master: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Turn activity rows into envelope events; rows of unknown type or customer are quarantined."""
    customers = tables.load_customers(master)
    built = envelope.build_events(envelope.enrich_activity(activity, customers))
    built.write.mode("overwrite").parquet(events_path)
    envelope.unbuildable_activity(activity, customers).write.mode("overwrite").parquet(quarantine_path)
    return activity.sparkSession.read.parquet(events_path)


def upsert_summaries(spark: SparkSession, new_rows: DataFrame, table_path: str, version_path: str) -> DataFrame:
    """Insert or replace summary rows by customer_id into the table at `table_path`.

    The table is created when absent. The result is written as a new version at
    `version_path` (the plan reads the current table, so it never overwrites it in place).
    """
    saved = tables.read_or_empty(spark, table_path, S.OPERATIONS, "summary table")
    operations.upsert_operations(saved, new_rows).write.mode("overwrite").parquet(version_path)
    return spark.read.schema(S.OPERATIONS).parquet(version_path)


STATE = {"operations": S.OPERATIONS, "alerts": S.ALERT, "ledger": S.LEDGER}


def state_store(spark: SparkSession, root: str, **saved: str) -> PartedTables:
    """The operational tables kept under `root`: operations, alerts and ledger.

    A new store begins with the saved tables at the given paths, which are read where they
    lie, or empty; an existing one stays as it is.
    """
    store = PartedTables(spark, root)
    if store.latest()[0] < 0:
        store.commit({name: [saved[name]] if saved.get(name) else [] for name in STATE}, after=-1)
    return store


def apply_new_events(history: DataFrame, store: PartedTables, processed_at: datetime | None = None) -> DataFrame:
    """Apply each event that the store's ledger doesn't know yet, once, and return the summaries.

    Summaries, new failed-payment alerts and the events' ids become one new version, so they
    change together or not at all. Alerts and ids are added as new parts; only the summaries,
    one row per customer, are written anew. Without a new event nothing is written.
    """
    spark = history.sparkSession
    version, parts = store.latest()
    saved = {name: store.read(name, schema) for name, schema in STATE.items()}
    new_path = run_dir(spark, "new-events")
    dedup.unprocessed_events(dedup.first_arrivals(history), saved["ledger"]).write.parquet(new_path)
    new_events = spark.read.schema(S.EVENT).parquet(new_path)
    if not new_events.isEmpty():
        merged = operations.merge_operations(saved["operations"], operations.customer_operations(new_events))
        alerts = operations.billing_alerts(new_events).join(saved["alerts"].select("event_id"), "event_id", "left_anti")
        applied = dedup.ledger_entries(new_events, processed_at or run_timestamp())
        add = lambda name, rows: store.with_part(parts[name], name, rows.select(*STATE[name].fieldNames()), STATE[name])
        changed = {"alerts": add("alerts", alerts), "ledger": add("ledger", applied)}
        store.commit(changed | {"operations": [store.write_part("operations", merged)]}, after=version)
    files.remove_own(spark, new_path)
    return store.read("operations", S.OPERATIONS)


OPERATIONAL_NOTICE = "Waiting for consumer operational tables"
ANALYTICAL_NOTICE = "Spark analytics are not loaded yet"
#: The tables behind the overview, with the column that tells how fresh each is and what is
#: shown while it is missing.
SERVING_TABLES = {
    "customer_operations": ("last_event_time", OPERATIONAL_NOTICE),
    "billing_alerts": ("created_at", OPERATIONAL_NOTICE),
    "customer_segment_scores": ("scored_at", ANALYTICAL_NOTICE),
    "analytics_event_volume": (None, ANALYTICAL_NOTICE),
    "analytics_payment_failure_rate": (None, ANALYTICAL_NOTICE),
    "analytics_usage_by_service": (None, ANALYTICAL_NOTICE),
}


def serving_status(spark: SparkSession, serving: Serving) -> DataFrame:
    """Per serving table: whether it exists, its rows, its newest time, and a notice if it is missing.

    Only absence gives a notice; a refused login or an unreadable table is an error.
    """
    schema = "table_name string, available boolean, stored_rows bigint, newest timestamp, notice string"
    status = None
    for name, (time, notice) in SERVING_TABLES.items():
        found = serving.find(spark, name)
        if found is None:
            row = spark.createDataFrame([(name, False, None, None, notice)], schema)
        else:
            newest = F.max(time) if time else F.lit(None)
            row = found.agg(F.count("*").alias("stored_rows"), newest.cast("timestamp").alias("newest")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("available"), "stored_rows", "newest",
                F.lit(None).cast("string").alias("notice"),
            )
        status = row if status is None else status.unionByName(row)
    return status


def _panel(df: DataFrame, panel: str, item, detail, value, at, place=None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (place if place is not None else F.col("place")).cast("int").alias("place"),
        item.cast("string").alias("item"),
        detail.cast("string").alias("detail"),
        value.cast("double").alias("value"),
        at.cast("timestamp").alias("at"),
    )


def overview(
    spark: SparkSession, operations_state: DataFrame | None, alerts: DataFrame | None, serving: Serving
) -> DataFrame:
    """The dashboard as one long table of panels (panel, place, item, detail, value, at).

    Panels: `kpis` (customers, events, open alerts), the top-ten lists `recent_customers`,
    `recent_open_alerts` and `latest_segments`, and the insight read-backs
    `event_volume`, `payment_failure_rate` and `usage_by_service`. Summaries and alerts are
    given, or None where they are to come from the serving tables `customer_operations` and
    `billing_alerts`. A serving table that does not exist yet reads as empty, and the panel
    `notices` names it, so that "none yet" and "never published" can be told apart.
    """
    given = {"customer_operations": operations_state, "billing_alerts": alerts}
    missing = [t for t in SERVING_TABLES if given.get(t) is None and serving.find(spark, t) is None]
    if operations_state is None:
        operations_state = serving.read(spark, "customer_operations", S.OPERATIONS)
    if alerts is None:
        alerts = serving.read(spark, "billing_alerts", S.ALERT)
    none = F.lit(None)
    kpis = dashboard.overview_kpis(operations_state, alerts)
    kpi_rows = kpis.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("p"), F.lit("customers").alias("k"), F.col("customers").alias("v")),
                F.struct(F.lit(2).alias("p"), F.lit("events").alias("k"), F.col("events").alias("v")),
                F.struct(F.lit(3).alias("p"), F.lit("failed_payments").alias("k"), F.col("failed_payments").alias("v")),
            )
        ).alias("x")
    )
    parts = [
        _panel(kpi_rows, "kpis", F.col("x.k"), none, F.col("x.v"), none, place=F.col("x.p")),
        _panel(
            dashboard.recent_customers(operations_state), "recent_customers",
            F.col("customer_id"), F.col("last_event_type"), none, F.col("last_event_time"),
        ),
        _panel(
            dashboard.recent_open_alerts(alerts), "recent_open_alerts",
            F.col("event_id"), F.col("message"), F.col("customer_id"), F.col("created_at"),
        ),
    ]
    scores = serving.read(spark, "customer_segment_scores", S.SEGMENT_SCORES)
    parts.append(
        _panel(dashboard.latest_segments(scores), "latest_segments", F.col("customer_id"), none, F.col("segment"), F.col("scored_at"))
    )
    volume = serving.read(spark, "analytics_event_volume", "event_type string, events bigint")
    parts.append(
        _panel(insights.ranked_event_volume(volume), "event_volume", F.col("event_type"), none, F.col("events"), none)
    )
    rate = serving.read(
        spark, "analytics_payment_failure_rate", "payments bigint, failed_payments bigint, failure_rate double"
    )
    rate_rows = rate.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("p"), F.lit("payments").alias("k"), F.col("payments").cast("double").alias("v")),
                F.struct(F.lit(2).alias("p"), F.lit("failed_payments").alias("k"), F.col("failed_payments").cast("double").alias("v")),
                F.struct(F.lit(3).alias("p"), F.lit("failure_rate").alias("k"), F.round("failure_rate", 2).alias("v")),
            )
        ).alias("x")
    )
    parts.append(_panel(rate_rows, "payment_failure_rate", F.col("x.k"), none, F.col("x.v"), none, place=F.col("x.p")))
    usage = serving.read(
        spark, "analytics_usage_by_service", "internet_service string, average_data_gb double, minutes bigint"
    )
    parts.append(
        _panel(
            insights.ranked_usage(usage), "usage_by_service", F.col("internet_service"),
            F.format_number(F.round("average_data_gb", 2), 2), F.col("minutes"), none,
        )
    )
    notices = [(i, t, SERVING_TABLES[t][1]) for i, t in enumerate(missing, 1)]
    notices = spark.createDataFrame(notices, "place int, name string, notice string")
    parts.append(_panel(notices, "notices", F.col("name"), F.col("notice"), none, none))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
