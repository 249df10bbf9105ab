"""Subscriber activity and billing analytics on Spark.

Batch and streaming jobs over telecom event history: validation and ingest of raw
messages, first-arrival deduplication, per-customer operational summaries and
failed-payment alerts, event insights, and K-Means customer segmentation.

All operators are ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions; I/O lives in :mod:`subscriber_insights.sources` and the whole jobs in
:mod:`subscriber_insights.plans` and :mod:`subscriber_insights.streaming`.
"""

__all__ = ["schema"]
