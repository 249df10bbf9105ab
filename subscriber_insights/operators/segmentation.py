"""Customer segmentation: behaviour features, K-Means, nearest-centre scoring, silhouette.

Features are one hash aggregate per customer. A segmentation model is a handful of
centres (k rows), so scoring compiles the centres into column expressions: every
task compares its rows against k literal vectors, like a broadcast, with no join.
The silhouette uses the squared-Euclidean identity
    mean_j ||x - y_j||^2 = ||x||^2 - 2 x . mean(y) + mean(||y||^2)
so it needs only per-segment counts, sums and squared-norm sums, never point pairs.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import FEATURES
from ..functions.columns import is_failed_payment

def customer_features(events: DataFrame) -> DataFrame:
    """Five behaviour features per customer; no column is null."""
    typ = F.col("event_type")
    return events.groupBy("customer_id").agg(
        F.coalesce(F.avg("customer.tenure_months"), F.lit(0.0)).alias("tenure_months"),
        F.coalesce(F.avg(F.when(typ == "invoice", F.col("payload.amount"))), F.lit(0.0)).alias("monthly_charge"),
        F.count_if(typ == "support_call").alias("support_calls"),
        F.coalesce(F.sum(F.when(typ == "usage", F.col("payload.data_gb"))), F.lit(0.0)).alias("usage_gb"),
        F.count_if(is_failed_payment(typ, F.col("payload.status"))).alias("failed_payments"),
    )


def feature_vectors(features: DataFrame) -> DataFrame:
    """The five features as an unscaled array<double> in fixed order."""
    return features.select("customer_id", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"))


def load_centres(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    """(segment, centre) pairs of a saved model, ascending by segment."""
    rows = centroids.select("segment", *FEATURES).orderBy("segment").collect()
    if not rows:
        raise ValueError("the segmentation model has no centres")
    return [(int(r["segment"]), [float(r[f]) for f in FEATURES]) for r in rows]


def _squared_distance(centre: list[float]):
    total = None
    for name, c in zip(FEATURES, centre):
        d = F.col(name).cast("double") - F.lit(c)
        total = d * d if total is None else total + d * d
    return total


def assign_segments(features: DataFrame, centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Nearest centre (Euclidean, ties to the lowest segment) and the distance to it."""
    reached = [F.struct(_squared_distance(centre).alias("d"), F.lit(segment).alias("s")) for segment, centre in centres]
    scored = features.select("customer_id", F.array_min(F.array(*reached)).alias("_best"))
    return scored.select(
        "customer_id",
        F.col("_best.s").cast("int").alias("segment"),
        F.sqrt(F.col("_best.d")).alias("distance"),
    )


def segment_scores(assigned: DataFrame, as_of) -> DataFrame:
    """customer_id, segment and one shared `scored_at` for the whole run."""
    return assigned.select("customer_id", F.col("segment").cast("int"), F.lit(as_of).cast("timestamp").alias("scored_at"))


def segment_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per segment in `before`, the customers that `after` also assigns and how many of them moved."""
    moved = before.select("customer_id", "segment").join(
        after.select("customer_id", F.col("segment").alias("_after")), "customer_id"
    )
    return moved.groupBy("segment").agg(
        F.count("*").alias("customers"), F.count_if(F.col("segment") != F.col("_after")).alias("drifted")
    )


def silhouette(features: DataFrame, assigned: DataFrame) -> DataFrame:
    """Mean silhouette with squared Euclidean distance; null with fewer than two segments.

    Per-segment statistics (k rows) are gathered first; each point then needs only
    its own features and those k summaries.
    """
    points = features.join(assigned.select("customer_id", "segment"), "customer_id")
    norm = None
    for f in FEATURES:
        term = F.col(f).cast("double") * F.col(f).cast("double")
        norm = term if norm is None else norm + term
    stats_rows = (
        points.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(norm).alias("sq"),
            *[F.sum(F.col(f).cast("double")).alias(f) for f in FEATURES],
        )
        .collect()
    )
    if len(stats_rows) < 2:
        return points.agg(F.lit(None).cast("double").alias("silhouette"))
    stats = {int(r["segment"]): r for r in stats_rows}

    x_norm = norm

    def mean_distance_sum(seg):
        r = stats[seg]
        dot = None
        for f in FEATURES:
            term = F.col(f).cast("double") * F.lit(float(r[f]))
            dot = term if dot is None else dot + term
        # sum over members j of ||x - y_j||^2
        return F.lit(float(r["n"])) * x_norm - F.lit(2.0) * dot + F.lit(float(r["sq"]))

    seg = F.col("segment")
    n_own = F.lit(None).cast("double")
    a = F.lit(None).cast("double")
    for s, r in stats.items():
        n_own = F.when(seg == s, F.lit(float(r["n"]))).otherwise(n_own)
        a = F.when(seg == s, mean_distance_sum(s) / F.lit(max(float(r["n"]) - 1.0, 1.0))).otherwise(a)
    b = None
    for s, r in stats.items():
        other = F.when(seg != s, mean_distance_sum(s) / F.lit(float(r["n"])))
        b = other if b is None else F.least(b, other)
    a_col, b_col = F.col("_a"), F.col("_b")
    s_i = (
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .when(a_col < b_col, F.lit(1.0) - a_col / b_col)
        .when(a_col > b_col, b_col / a_col - F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return (
        points.select(n_own.alias("_n"), a.alias("_a"), b.alias("_b"))
        .select(s_i.alias("_s"))
        .agg(F.avg("_s").alias("silhouette"))
    )


def segment_profile(features: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per populated segment: its size and the mean of each feature."""
    return (
        features.join(assigned.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES])
    )


def segmenter_pipeline(k: int = 4, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> Pipeline:
    """VectorAssembler over the five unscaled features, then K-Means (k-means|| init)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="prediction"),
        ]
    )


def fit_segmenter(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> PipelineModel:
    """Fit K-Means on every customer's features; fewer than k distinct vectors is an error."""
    distinct = features.select(*FEATURES).distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"need at least {k} distinct feature vectors to fit {k} segments, found {distinct}")
    return segmenter_pipeline(k, seed, max_iter, tol).fit(features)


def model_centres(model: PipelineModel) -> list[tuple[int, list[float]]]:
    centres = model.stages[-1].clusterCenters()
    return [(i, [float(v) for v in c]) for i, c in enumerate(centres)]


def saved_model_centres(path: str) -> list[tuple[int, list[float]]]:
    """The centres of a pipeline saved by the training job, numbered as the model numbers them."""
    return model_centres(PipelineModel.load(path))


def model_silhouette(model: PipelineModel, features: DataFrame) -> float:
    """Silhouette of a fitted model on its training rows, as MLlib's evaluator computes it."""
    predictions = model.transform(features)
    return ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(predictions)
