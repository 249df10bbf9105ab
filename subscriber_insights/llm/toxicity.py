"""Toxicity scores from confirmed toxic texts and texts without a label.

A linear classifier learns from positive and unlabelled examples. Texts without a label hold
toxic ones too, so what the confirmed examples would cost as negatives, times the share of
toxic texts at large, is taken off the unlabelled texts' cost. That difference can't truly
be negative; where it falls below zero, the fit has gone too far and steps back.

The classifier looks at word beginnings and whole words that are far more common in toxic
texts, and at how often they stand in a text.
"""

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import slices, written

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths count, and whole words (marked by a space at the end).
SHORTEST, LONGEST = 3, 7
#: Evidence that a part must have at least: toxic texts that hold it, times the logarithm of
#: how much more common it is among them.
EVIDENCE = 8.0
PARTS = 300
EXAMPLES = 5_000
#: Words remembered with their parts before the memory is emptied.
REMEMBERED = 200_000
STEPS, RATE, DECAY = 400, 0.05, 1e-3


def word_parts(word: str) -> tuple[str, ...]:
    return f"{word} ", *(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1))


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Classifier:
    """Weights of word parts; the last weight belongs to the number of words."""

    def __init__(self, parts: list[str], weights: np.ndarray, bias: float):
        self.parts, self.weights, self.bias = parts, weights, bias
        self.places = {x: k for k, x in enumerate(parts)}
        self.known: dict[str, list[int]] = {}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Logarithms of how often each part stands in each text, and of the text's length."""
        places, known = self.places, self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = np.zeros((len(texts), len(places) + 1))
        for row, text in zip(found, texts):
            own = words(text)
            for word, count in Counter(own).items():
                at = known.get(word)
                if at is None:
                    at = known[word] = [places[x] for x in word_parts(word) if x in places]
                for k in at:
                    row[k] += count
            row[-1] = len(own)
        return np.log1p(found)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _logistic(self.features(texts) @ self.weights + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias with the least corrected risk; `prior` is the share of toxic texts at large."""
    x, n, m = np.concatenate([toxic, unlabelled]), len(toxic), len(unlabelled)
    x = np.c_[x, np.ones(n + m)]
    weights = np.append(np.zeros(x.shape[1] - 1), log(prior / (1 - prior)))
    decay = np.append(np.full(x.shape[1] - 1, DECAY), 0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = x @ weights
        chance = _logistic(score)
        as_negative = np.logaddexp(0, score)
        if as_negative[n:].mean() >= prior * as_negative[:n].mean():
            slope = np.append(np.full(n, -prior / n), chance[n:] / m)
        else:
            slope = np.append(prior * chance[:n] / n, -chance[n:] / m)
        gradient = slope @ x + decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def telling_parts(examples: DataFrame, most: int = PARTS) -> list[str]:
    """Word parts with the strongest evidence; `examples` has text and toxic (boolean).

    Tasks count in how many toxic and other texts each part stands; only the parts chosen
    reach the driver.
    """

    def run(batches):
        counts = {True: Counter(), False: Counter()}
        for some in slices(batches):
            for text, toxic in zip(*(x.to_pylist() for x in some.columns)):
                counts[toxic].update({part for word in set(words(text)) for part in word_parts(word)})
        for toxic, parts in counts.items():
            columns = pa.array([*parts], pa.string()), pa.array([*parts.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([toxic] * len(parts), pa.bool_())], names=["part", "n", "toxic"])

    sizes = {x["toxic"]: x["count"] for x in examples.groupBy("toxic").count().collect()}
    count = lambda toxic: F.sum(F.when(F.col("toxic") == F.lit(toxic), F.col("n")).otherwise(0))
    counts = examples.select("text", "toxic").mapInArrow(run, "part string, n long, toxic boolean")
    counts = counts.groupBy("part").agg(count(True).alias("own"), count(False).alias("others")).where("own > 1")
    ratio = (F.col("own") / sizes.get(True, 1)) / ((F.col("others") + 1) / (sizes.get(False, 0) + 1))
    best = counts.select("part", (F.col("own") * F.log(ratio)).alias("evidence")).where(F.col("evidence") > EVIDENCE)
    return [x.part for x in best.orderBy(F.desc("evidence"), "part").limit(most).collect()]


def train(docs: DataFrame, confirmed: DataFrame, prior: float, most: int = EXAMPLES) -> Classifier:
    """Fit on up to `most` confirmed toxic texts and as many texts of any kind.

    `docs` has doc_id and text, `confirmed` the doc_ids of toxic texts. Both samples are spread
    by a hash of the id and are chosen by ids alone, so only their own texts are moved; a
    null id is never chosen, and rows that repeat an id count once. Texts are read in tasks,
    and the driver gets PARTS + 1 numbers for each, however long they are. `prior` is the
    share of toxic texts among all. Without a confirmed example, every text scores `prior`.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    ids = docs.select("doc_id").where("doc_id is not null").distinct()

    def sample(chosen: DataFrame, toxic: bool) -> DataFrame:
        return chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(toxic).alias("toxic"))

    toxic_ids = ids.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    chosen = written(sample(toxic_ids, True).union(sample(ids, False)), "example-ids")  # at most 2 * most rows
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "toxic"])
    examples = written(examples.select("text", "toxic"), "toxic-examples")
    parts = telling_parts(examples)
    empty = Classifier(parts, np.zeros(len(parts) + 1), log(prior / (1 - prior)))

    def run(batches):
        for some in slices(batches):
            rows = pa.array([*empty.features(some.column(0).to_pylist()).astype("f4")], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([some.column(1), rows], names=["toxic", "features"])

    table = examples.select("text", "toxic").mapInArrow(run, "toxic boolean, features array<float>").toArrow()
    toxic = table.column("toxic").to_numpy()
    if not toxic.any() or toxic.all():
        return empty
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(len(toxic), -1).astype("f8")
    order = np.lexsort((*features.T, ~toxic))  # rows arrive in any order; sums should not depend on it
    features, toxic = features[order], toxic[order]
    return Classifier(parts, *fit(features[toxic], features[~toxic], prior))


def toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Score every document by its whole text: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    Reads `doc_id` and `text`. Null and empty texts have no words and get the score that
    the classifier gives to those; repeated rows score alike.
    """

    def run(batches):
        for some in slices(batches):
            scores = classifier.scores(some.column(1).to_pylist())
            predicted = pa.array((scores >= 0.5).astype("i4"))
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(scores), predicted], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
