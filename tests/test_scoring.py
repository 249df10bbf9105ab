"""Scoring jobs checked against a brute-force computation in pandas and numpy."""

from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq

from subscriber_insights import schema as S
from subscriber_insights.plans import table_jobs
from subscriber_insights.streaming import stream_jobs


def _features(events: pd.DataFrame) -> pd.DataFrame:
    e = events
    tenure = e["customer"].map(lambda c: c["tenure_months"])
    amount = e["payload"].map(lambda p: p["amount"])
    status = e["payload"].map(lambda p: p["status"])
    gb = e["payload"].map(lambda p: p["data_gb"])
    frame = pd.DataFrame({
        "customer_id": e["customer_id"],
        "tenure": tenure.astype("float"),
        "charge": amount.where(e["event_type"] == "invoice").astype("float"),
        "support": (e["event_type"] == "support_call").astype(int),
        "gb": gb.where(e["event_type"] == "usage").astype("float"),
        "failed": ((e["event_type"] == "payment") & (status == "failed")).astype(int),
    })
    g = frame.groupby("customer_id")
    return pd.DataFrame({
        "tenure_months": g["tenure"].mean().fillna(0.0),
        "monthly_charge": g["charge"].mean().fillna(0.0),
        "support_calls": g["support"].sum(),
        "usage_gb": g["gb"].sum(min_count=1).fillna(0.0),
        "failed_payments": g["failed"].sum(),
    })


def _nearest(features: pd.DataFrame, centroids: pd.DataFrame) -> dict:
    c = centroids.sort_values("segment")
    centres = c[list(S.FEATURES)].to_numpy(float)
    x = features[list(S.FEATURES)].to_numpy(float)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return dict(zip(features.index, c["segment"].to_numpy()[d.argmin(axis=1)]))


def _tables(folder):
    events = pq.read_table(f"{folder}/event_archive.parquet").to_pandas()
    centroids = pq.read_table(f"{folder}/segment_centroids.parquet").to_pandas()
    return events, centroids


def test_score_new_activity_brute_force(spark, sf001):
    events, centroids = _tables(sf001)
    cutoff = pd.Timestamp("2026-09-15T10:00:00Z")
    expected = _nearest(_features(events[events["event_time"] > cutoff]), centroids)
    as_of = datetime(2026, 10, 1, tzinfo=timezone.utc)
    got = table_jobs.score_new_activity(spark, sf001, as_of=as_of).collect()
    assert {r["customer_id"]: r["segment"] for r in got} == expected
    assert {r["scored_at"] for r in got} == {datetime(2026, 10, 1)}


def test_latest_segments_brute_force(spark, sf001):
    events, centroids = _tables(sf001)
    segments = _nearest(_features(events), centroids)
    lowest = sorted(segments)[:10]
    got = table_jobs.latest_segments(spark, sf001, as_of=datetime(2026, 10, 1, tzinfo=timezone.utc)).collect()
    assert [r["place"] for r in got] == list(range(1, 11))
    assert [r["customer_id"] for r in got] == lowest
    assert [r["segment"] for r in got] == [segments[c] for c in lowest]


def test_watermarked_dedup_keeps_one_row_per_id(spark, sf001):
    events, _ = _tables(sf001)
    out = stream_jobs.watermarked_dedup(spark, sf001)
    ids = [r["event_id"] for r in out.select("event_id").collect()]
    assert len(ids) == len(set(ids)) == events["event_id"].nunique()
