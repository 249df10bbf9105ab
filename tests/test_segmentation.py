"""Segmentation: fit quality and labels up to renaming, model save/load, scoring, silhouette."""

import itertools

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from subscriber_insights import schema as S
from subscriber_insights.operators import segmentation
from subscriber_insights.plans import jobs
from subscriber_insights.sources import tables


@pytest.fixture(scope="module")
def features(spark, sf001):
    return segmentation.customer_features(tables.envelope_only(tables.read_archive(spark, sf001))).cache()


def _best_relabel_agreement(a, b):
    labels = sorted(set(a) | set(b))
    best = 0
    for perm in itertools.permutations(labels):
        mapping = dict(zip(labels, perm))
        best = max(best, sum(mapping[x] == y for x, y in zip(a, b)))
    return best / len(a)


def test_train_job_groups_like_an_independent_fit(spark, sf001, features, scratch):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    scores, silhouette = jobs.train_segmenter(
        spark, history, f"{scratch}/model", f"{scratch}/segments", jobs.Serving(root=f"{scratch}/serving")
    )
    got = {r["customer_id"]: r["segment"] for r in scores.collect()}
    assert len(got) == features.count()
    assert scores.select("scored_at").distinct().count() == 1
    vec = VectorAssembler(inputCols=list(S.FEATURES), outputCol="features").transform(features)
    ref = KMeans(k=4, seed=42, maxIter=20, tol=1e-4).fit(vec).transform(vec)
    ref_labels = {r["customer_id"]: r["prediction"] for r in ref.collect()}
    ids = sorted(got)
    assert _best_relabel_agreement([got[i] for i in ids], [ref_labels[i] for i in ids]) >= 0.95
    assert -1.0 <= silhouette <= 1.0
    # every customer is nearest to its own segment's centre
    model = PipelineModel.load(f"{scratch}/model")
    centres = np.array(model.stages[-1].clusterCenters())
    for r in features.collect():
        x = np.array([float(r[f]) for f in S.FEATURES])
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[got[r["customer_id"]]] <= d.min() + 1e-9


def test_too_few_distinct_vectors_is_an_error(spark, features):
    few = features.limit(3)
    with pytest.raises(ValueError):
        segmentation.fit_segmenter(few)


def test_nearest_centre_ties_go_to_lowest_segment(spark):
    rows = [(1, 0.0, 0.0, 0, 0.0, 0), (2, 2.0, 0.0, 0, 0.0, 0)]
    feats = spark.createDataFrame(rows, "customer_id bigint, tenure_months double, monthly_charge double, "
                                        "support_calls bigint, usage_gb double, failed_payments bigint")
    centres = [(0, [1.0, 0, 0, 0, 0]), (1, [3.0, 0, 0, 0, 0]), (2, [-1.0, 0, 0, 0, 0])]
    out = {r["customer_id"]: (r["segment"], r["distance"]) for r in segmentation.assign_segments(feats, centres).collect()}
    assert out[1] == (0, 1.0)
    assert out[2] == (0, 1.0)


def test_silhouette_matches_brute_force(spark, features, sf001):
    centres = segmentation.load_centres(tables.read_centroids(spark, tables.table_path(sf001, "segment_centroids")))
    assigned = segmentation.assign_segments(features, centres)
    got = segmentation.silhouette(features, assigned).first()["silhouette"]
    seg = {r["customer_id"]: r["segment"] for r in assigned.collect()}
    pts = {r["customer_id"]: np.array([float(r[f]) for f in S.FEATURES]) for r in features.collect()}
    ids = list(pts)
    X = np.array([pts[i] for i in ids])
    L = np.array([seg[i] for i in ids])
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(ids)):
        own = L == L[i]
        n_own = own.sum()
        if n_own == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (n_own - 1)
        b = min(D[i, L == c].mean() for c in set(L) if c != L[i])
        s.append(1 - a / b if a < b else (b / a - 1 if a > b else 0.0))
    assert abs(got - float(np.mean(s))) < 1e-9


def test_silhouette_with_one_segment_is_null(spark, features):
    assigned = features.select("customer_id", F.lit(0).alias("segment"))
    assert segmentation.silhouette(features, assigned).first()["silhouette"] is None


def test_reloaded_model_scores_like_the_fitted_one(spark, sf001, features, scratch):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    scores, _ = jobs.train_segmenter(
        spark, history, f"{scratch}/model", f"{scratch}/segments", jobs.Serving(root=f"{scratch}/serving")
    )
    centres = segmentation.saved_model_centres(f"{scratch}/model")
    again = segmentation.assign_segments(features, centres)
    fitted = {r["customer_id"]: r["segment"] for r in scores.collect()}
    reloaded = {r["customer_id"]: r["segment"] for r in again.collect()}
    assert fitted == reloaded
    later = jobs.score_new_activity(
        spark, history, centres, f"{scratch}/latest", jobs.Serving(root=f"{scratch}/serving2"),
        cutoff="2026-09-15T10:00:00Z",
    )
    assert later.count() == history.where("event_time > timestamp'2026-09-15 10:00:00'").select("customer_id").distinct().count()


def test_segment_counts_agree_with_their_centres(spark, sf001, scratch):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    found = jobs.choose_segment_count(spark, history, f"{scratch}/features", ks=[2, 5]).collect()
    features = spark.read.parquet(f"{scratch}/features")
    assert [(x.k, x.segment) for x in found] == [(k, i) for k in (2, 5) for i in range(k)]
    for k in (2, 5):
        rows = [x for x in found if x.k == k]
        assigned = segmentation.assign_segments(features, [(x.segment, [x[f] for f in S.FEATURES]) for x in rows])
        sizes = {x["segment"]: x["count"] for x in assigned.groupBy("segment").count().collect()}
        assert {x.segment: x.customers for x in rows} == {x.segment: sizes.get(x.segment, 0) for x in rows}
        score = segmentation.silhouette(features, assigned).first()[0]
        assert {round(x.silhouette, 9) for x in rows} == {round(score, 9)}


def test_more_segments_than_distinct_customers_are_left_out(spark, sf001, scratch):
    history = tables.envelope_only(tables.read_archive(spark, sf001))
    few = history.join(history.select("customer_id").distinct().orderBy("customer_id").limit(3), "customer_id", "left_semi")
    assert {x.k for x in jobs.choose_segment_count(spark, few, f"{scratch}/features").collect()} == {2, 3}
