"""Jobs run over a table folder: one function per report or job, taking (spark, folder).

`folder` holds the input tables as `<table>.parquet` (event_archive, event_messages,
activity_feed, customer_master, operations_state, alert_state, processed_ledger,
segment_centroids). Jobs that write outputs put them in a fresh run folder under
the cluster's shared checkpoint folder and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import audit, billing, dedup, envelope, insights, operations, segmentation, validation
from ..operators import overview as dashboard
from ..session import accept_repeated_json_keys, run_dir, use_utc
from ..sources import sinks, tables
from . import jobs, platform

DEFAULT_CUTOFF = "2026-09-15T10:00:00Z"


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.envelope_only(tables.read_archive(spark, folder))


def _unique(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.first_arrivals(_archive(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    accept_repeated_json_keys(spark)
    return tables.read_messages(spark, tables.table_path(folder, "event_messages"))


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_customer_master(spark, tables.table_path(folder, "customer_master"))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.read_activity(spark, tables.table_path(folder, "activity_feed"))


def _operations_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summaries; a missing table reads as empty, with a notice."""
    return tables.read_or_empty(spark, tables.table_path(folder, "operations_state"), S.OPERATIONS, "operations_state")


def _alert_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved alerts; a missing table reads as empty, with a notice."""
    return tables.read_or_empty(spark, tables.table_path(folder, "alert_state"), S.ALERT, "alert_state")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_ledger(spark, tables.table_path(folder, "processed_ledger"))


def _saved_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved alerts; a missing table is an error, as its alerts would count as absent."""
    return tables.read_alerts(spark, tables.table_path(folder, "alert_state"))


def _centres(spark: SparkSession, folder: str):
    return segmentation.load_centres(tables.read_centroids(spark, tables.table_path(folder, "segment_centroids")))


# --- history scans and envelope -------------------------------------------------------


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return _archive(spark, folder)


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    return envelope.flatten_events(_archive(spark, folder))


def post_cutoff_events(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    use_utc(spark)
    return envelope.after_cutoff(tables.read_archive(spark, folder), cutoff).select(
        "seq", "event_id", "event_time", "event_type", "customer_id"
    )


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_customers(_master(spark, folder))


def enrich_activity(spark: SparkSession, folder: str) -> DataFrame:
    enriched = envelope.enrich_activity(_activity(spark, folder), tables.load_customers(_master(spark, folder)))
    return enriched.select(
        "activity_key", "customer_id", "activity_type", "occurred_at",
        "contract_type", "internet_service", "payment_method", "tenure",
    )


def build_events(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "build_events")
    return jobs.build_events(_activity(spark, folder), _master(spark, folder), f"{out}/events", f"{out}/quarantine")


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    return envelope.publish_events(_archive(spark, folder))


# --- delivery-level reports -----------------------------------------------------------


def replayed_events(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.replayed_events(_archive(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.late_arrivals(_unique(spark, folder))


def unprocessed_events(spark: SparkSession, folder: str) -> DataFrame:
    """New unique events; the run folder gets a ledger that adds their ids to the saved ones as a new part."""
    out = run_dir(spark, "unprocessed_events")
    store = jobs.state_store(spark, f"{out}/state", ledger=tables.table_path(folder, "processed_ledger"))
    version, parts = store.latest()
    new = dedup.unprocessed_events(_unique(spark, folder), store.read("ledger", S.LEDGER)).select(
        "seq", "event_id", "event_time", "event_type", "customer_id"
    )
    new.write.mode("overwrite").parquet(f"{out}/new_events")
    written = spark.read.parquet(f"{out}/new_events")
    added = dedup.ledger_entries(written, jobs.run_timestamp())
    store.commit(parts | {"ledger": store.with_part(parts["ledger"], "ledger", added, S.LEDGER)}, after=version)
    return written


# --- insights -------------------------------------------------------------------------


def event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_volume(_archive(spark, folder))


def payment_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_failure_rate(_archive(spark, folder))


def usage_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return insights.usage_by_service(_archive(spark, folder))


def unique_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_volume(_unique(spark, folder))


def unique_payment_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_failure_rate(_unique(spark, folder))


def unique_usage_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return insights.usage_by_service(_unique(spark, folder))


def ranked_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ranked_event_volume(insights.event_volume(_archive(spark, folder)))


def ranked_usage(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ranked_usage(insights.usage_by_service(_archive(spark, folder)))


def daily_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return insights.daily_event_volume(_archive(spark, folder))


def failure_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    return insights.failure_rate_by_contract(_archive(spark, folder))


def batch_insights(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "batch_insights")
    serving = jobs.Serving(root=f"{out}/serving")
    return jobs.batch_insights(spark, _archive(spark, folder), f"{out}/snapshots", serving)


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_dir(spark, 'write_snapshot')}/event_volume"
    sinks.write_snapshot(insights.event_volume(_archive(spark, folder)), path, partitions=1)
    return spark.read.parquet(path)


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """Usage by service published as the serving table `analytics_usage_by_service`.

    Without a database URL the serving table is a Parquet folder in the run folder.
    """
    serving = jobs.Serving(root=f"{run_dir(spark, 'publish_table')}/serving")
    serving.publish(insights.usage_by_service(_archive(spark, folder)), "analytics_usage_by_service")
    return serving.read(spark, "analytics_usage_by_service", None)


# --- operations -----------------------------------------------------------------------


def customer_operations(spark: SparkSession, folder: str) -> DataFrame:
    return operations.customer_operations(_unique(spark, folder))


def last_event(spark: SparkSession, folder: str) -> DataFrame:
    return operations.last_event(_unique(spark, folder))


def last_payment_fields(spark: SparkSession, folder: str) -> DataFrame:
    return operations.last_payment_fields(_unique(spark, folder))


def alert_level(spark: SparkSession, folder: str) -> DataFrame:
    return operations.alert_level(_unique(spark, folder))


def billing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.billing_alerts(_unique(spark, folder))


def merge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.merge_alerts(_alert_state(spark, folder), operations.billing_alerts(_unique(spark, folder)))


def upsert_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries over the whole history upserted into the saved table, written as a new version."""
    return jobs.upsert_summaries(
        spark,
        operations.customer_operations(_unique(spark, folder)),
        tables.table_path(folder, "operations_state"),
        f"{run_dir(spark, 'upsert_operations')}/operations",
    )


def merge_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Events that the ledger doesn't know yet folded into the saved summaries."""
    saved = {"operations": "operations_state", "ledger": "processed_ledger"}
    paths = {name: tables.table_path(folder, table) for name, table in saved.items()}
    store = jobs.state_store(spark, run_dir(spark, "merge_operations"), **paths)
    return jobs.apply_new_events(_archive(spark, folder), store)


def publish_operations(spark: SparkSession, folder: str) -> DataFrame:
    """The archive applied to the saved summaries, alerts and ids: per customer, the summary and its alerts.

    The tables lie in a file store here; `sources.serving_database` keeps them in a database.
    """
    use_utc(spark)
    saved = {"operations": "operations_state", "alerts": "alert_state", "ledger": "processed_ledger"}
    paths = {name: tables.table_path(folder, table) for name, table in saved.items()}
    store = jobs.state_store(spark, run_dir(spark, "publish_operations"), **paths)
    summaries = jobs.apply_new_events(_archive(spark, folder), store)
    return operations.with_alert_counts(summaries, store.read("alerts", S.ALERT))


def run_platform(spark: SparkSession, folder: str) -> DataFrame:
    """The whole platform over the activity feed, from an empty start: per customer, summary and segment."""
    out = run_dir(spark, "run_platform")
    serving = jobs.Serving(root=f"{out}/serving")
    return platform.run_platform(
        spark, _activity(spark, folder), _master(spark, folder), _centres(spark, folder), f"{out}/platform", serving
    )


def audit_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Events lost between archive and ledger, and failed-payment alerts missing or unfounded."""
    return audit.audit_operations(_archive(spark, folder), _ledger(spark, folder), _saved_alerts(spark, folder))


def monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    return billing.monthly_billing(_unique(spark, folder))


def unpaid_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Who owes what since when: invoices that payments don't cover yet."""
    return billing.unpaid_invoices(_unique(spark, folder))


def alert_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Open alerts for billing staff, with the next payment and the customer's segment."""
    return billing.alert_worklist(
        _saved_alerts(spark, folder), _archive(spark, folder), assign_segments(spark, folder)
    )


def message_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries straight from raw messages: ingest (with quarantine), first arrival per
    normalised id, summary."""
    out = run_dir(spark, "message_operations")
    events = jobs.ingest(_messages(spark, folder), f"{out}/published", f"{out}/quarantine")
    return operations.customer_operations(dedup.first_arrivals(events))


def serving_status(spark: SparkSession, folder: str) -> DataFrame:
    """The serving tables as before the first analytics run: only the operational ones exist."""
    use_utc(spark)
    serving = jobs.Serving(root=f"{run_dir(spark, 'serving_status')}/serving")
    serving.publish(tables.read_operations(spark, tables.table_path(folder, "operations_state")), "customer_operations")
    serving.publish(_saved_alerts(spark, folder), "billing_alerts")
    return jobs.serving_status(spark, serving)


# --- overview -------------------------------------------------------------------------


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.overview_kpis(_operations_state(spark, folder), _alert_state(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.active_customers(_operations_state(spark, folder))


def events_processed_total(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.events_processed_total(_operations_state(spark, folder))


def open_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.open_alert_count(_alert_state(spark, folder))


def recent_customers(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return dashboard.recent_customers(_operations_state(spark, folder))


def recent_open_alerts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return dashboard.recent_open_alerts(_alert_state(spark, folder))


def alert_preview(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return dashboard.alert_preview(_alert_state(spark, folder))


# --- segmentation ---------------------------------------------------------------------


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_features(_archive(spark, folder))


def unique_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_features(_unique(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.feature_vectors(segmentation.customer_features(_archive(spark, folder)))


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    features = segmentation.customer_features(_archive(spark, folder))
    return segmentation.assign_segments(features, _centres(spark, folder))


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    features = segmentation.customer_features(_archive(spark, folder))
    return segmentation.silhouette(features, segmentation.assign_segments(features, _centres(spark, folder)))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    features = segmentation.customer_features(_archive(spark, folder))
    return segmentation.segment_profile(features, segmentation.assign_segments(features, _centres(spark, folder)))


def segment_drift(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per whole-history segment, the customers active after `cutoff` and how many of them changed segment."""
    use_utc(spark)
    recent = segmentation.customer_features(envelope.after_cutoff(tables.read_archive(spark, folder), cutoff))
    return segmentation.segment_drift(
        assign_segments(spark, folder), segmentation.assign_segments(recent, _centres(spark, folder))
    )


def latest_segments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    features = segmentation.customer_features(_archive(spark, folder))
    assigned = segmentation.assign_segments(features, _centres(spark, folder))
    return dashboard.latest_segments(segmentation.segment_scores(assigned, as_of or jobs.run_timestamp()))


def train_segmenter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    out = run_dir(spark, "train_segmenter")
    scores, _ = jobs.train_segmenter(
        spark, _archive(spark, folder), f"{out}/model", f"{out}/customer_segments",
        jobs.Serving(root=f"{out}/serving"), as_of=as_of,
    )
    return scores


def choose_segment_count(spark: SparkSession, folder: str, ks=range(2, 9)) -> DataFrame:
    """Centres, sizes and silhouette of the segmentation for each segment count."""
    features = f"{run_dir(spark, 'choose_segment_count')}/features"
    return jobs.choose_segment_count(spark, _archive(spark, folder), features, ks)


def score_new_activity(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    use_utc(spark)
    out = run_dir(spark, "score_new_activity")
    centroids = tables.read_centroids(spark, tables.table_path(folder, "segment_centroids"))
    return jobs.score_new_activity(
        spark, tables.read_archive(spark, folder), centroids, f"{out}/latest_segment_scores",
        jobs.Serving(root=f"{out}/serving"), cutoff=cutoff, as_of=as_of,
    )


def predict_failed_payments(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Payments after `cutoff` with the risk of failing that earlier payments teach."""
    out = run_dir(spark, "predict_failed_payments")
    serving = jobs.Serving(root=f"{out}/serving")
    return jobs.predict_failed_payments(_archive(spark, folder), f"{out}/model", f"{out}/results", serving, cutoff)


# --- raw messages ---------------------------------------------------------------------


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_events(_messages(spark, folder))


def missing_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    return validation.missing_customer_fields(_messages(spark, folder))


def rejected_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return validation.rejected_event_report(_messages(spark, folder))


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "ingest_events")
    return jobs.ingest(_messages(spark, folder), f"{out}/published", f"{out}/quarantine")


def overview(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Publish insights and segment scores, then build the dashboard from the serving tables."""
    use_utc(spark)
    out = run_dir(spark, "overview")
    serving = jobs.Serving(root=f"{out}/serving")
    history = _archive(spark, folder)
    jobs.batch_insights(spark, history, f"{out}/snapshots", serving)
    features = segmentation.customer_features(history)
    scores = segmentation.segment_scores(
        segmentation.assign_segments(features, _centres(spark, folder)), as_of or jobs.run_timestamp()
    )
    serving.publish(scores, "customer_segment_scores")
    return jobs.overview(spark, _operations_state(spark, folder), _alert_state(spark, folder), serving)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest quarantine: every rejected raw message with seq, body and first failing check."""
    return validation.quarantine(_messages(spark, folder))


def unbuildable_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope quarantine: activity rows of an unknown type or without a customer, with the reason."""
    activity = _activity(spark, folder)
    return envelope.unbuildable_activity(activity, tables.load_customers(_master(spark, folder))).select(
        "activity_key", "customer_id", "activity_type", "occurred_at", "reason"
    )
