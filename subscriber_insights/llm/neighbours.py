"""Nearest vectors by inner product, with lists of near vectors and an adaptive scan.

One more dimension makes the largest inner product the smallest distance, and a random
rotation spreads the distance evenly over the dimensions. Each query scans the lists
nearest to it. A list is stored in blocks of columns; after each block, the distance so far
tells, by a hypothesis test, which candidates can no longer be among the nearest, and the
remaining columns are read only for the others.
"""

from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import written

SAMPLE = 20_000
ROWS = 50_000
COLUMNS = 16
#: Lists of a large table, and the fewest vectors a list is made for. Each list returns a
#: query's best vectors, so more lists would return more rows for the same result.
LISTS, LEAST = 20, 200
#: Pairs measured at once, and the share of them below which they are measured one by one.
PAIRS, FEW = 1_000_000, 0.02
DOUBT = 2.1


class Model:
    """Rotation and list centres, fitted on a sample; `largest` is the greatest length of all vectors."""

    def __init__(self, sample: np.ndarray, largest: float, lists: int, seed: int = 7):
        random = np.random.default_rng(seed)
        size = sample.shape[1] + 1
        self.largest = largest
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        rows = self.stored(sample)
        self.centres = rows[random.choice(len(rows), min(lists, len(rows)), replace=False)]
        for _ in range(10):
            near = self.ranked(rows, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, near, rows)
            count = np.bincount(near, minlength=len(self.centres))[:, None]
            self.centres = np.where(count > 0, sums / np.maximum(count, 1), self.centres)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.largest**2 - (vectors**2).sum(1), 0))
        return np.c_[vectors, rest] @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries, scaled to the greatest length, which changes no order."""
        length = np.sqrt((vectors**2).sum(1))[:, None]
        return np.c_[vectors * self.largest / length, np.zeros(len(vectors))] @ self.rotation

    def ranked(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The `count` nearest lists of each row, nearest first."""
        far = (self.centres**2).sum(1) - 2 * rows @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def scan(queries: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place of a query, place of a candidate) that may be among the query's k nearest.

    `columns` holds the candidates, transposed. The first candidates are measured in full and
    give each query a bound. With d of D columns seen, a pair is dropped once its distance
    so far, scaled up to D columns, exceeds the bound by more than chance allows. All pairs
    are measured together until few are left, and then only those.
    """
    size, count = columns.shape
    head = min(count, 4 * k)
    lengths, asked = columns**2, queries**2

    def distances(part: slice, some: slice | np.ndarray = slice(None)) -> np.ndarray:
        own = lengths[part, some].sum(0) - 2 * queries[:, part] @ columns[part, some]
        return asked[:, part].sum(1)[:, None] + own

    if count <= head:
        return tuple(x.ravel() for x in np.indices((len(queries), count)))
    bound = np.partition(distances(slice(None), slice(head)), k - 1)[:, k - 1] + 1e-12 * asked.sum(1)
    so_far, alive, who, near = np.zeros((len(queries), count)), None, None, None
    for d in range(0, size, COLUMNS):
        part = slice(d, min(d + COLUMNS, size))
        seen = part.stop
        allowed = bound * seen / size * (1 + DOUBT / sqrt(seen)) ** 2 if seen < size else bound * (1 + 1e-9)
        if who is None:
            so_far += distances(part)
            alive = so_far <= allowed[:, None] if alive is None else alive & (so_far <= allowed[:, None])
            if seen == size or np.count_nonzero(alive) < FEW * alive.size:
                who, near = np.nonzero(alive)
                so_far = so_far[alive]
        else:
            so_far = so_far + ((columns[part, near] - queries[who, part].T) ** 2).sum(0)
            keep = so_far <= allowed[who]
            who, near, so_far = who[keep], near[keep], so_far[keep]
    return who, near


def vector_length(vectors: DataFrame) -> int:
    """The most common length of usable vectors, or 0."""
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes.n if sizes else 0


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, embedding) with finite components that are not all zero."""
    x = F.col("embedding").cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    good = vectors.select("vec_id", x.alias("embedding")).where("vec_id is not null and embedding is not null")
    return good.where(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.8) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query is no candidate for itself. Vectors that
    are null, zero, not finite or not of the candidates' most common length take no part. Each query scans the
    given share of the lists, and further ones until they hold more than k vectors. The
    lists are fitted on SAMPLE rows, spread by a hash of the id, and hold every vector. Long
    lists and their queries are split into tiles of at most ROWS by ROWS, so memory is
    bounded however many vectors are alike. Ties go to the smaller vec_id, repeated rows
    count each, and an empty table gives no row.
    """
    spark = vectors.sparkSession
    size = vector_length(usable(vectors))
    base, asked = (written(usable(x).where(F.size("embedding") == size), "vectors") for x in (vectors, queries))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    count, largest = base.agg(F.count("*"), F.max(length)).first()
    result = "query_id long, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    model = Model(np.array([x.embedding for x in sample]), largest, max(1, min(count // LEAST, LISTS)))

    def place(embeddings: pd.Series) -> pd.Series:
        return pd.Series(model.ranked(model.stored(np.stack(embeddings)), 1)[:, 0])

    stored = written(base.withColumn("list", F.pandas_udf(place, "long")("embedding")), "lists")
    sizes = np.zeros(len(model.centres), "i8")
    for x in stored.groupBy("list").count().collect():
        sizes[x[0]] = x[1]
    probes = max(1, round(share * len(sizes)))

    def probe(embeddings: pd.Series) -> pd.Series:
        ranked = model.ranked(model.asked(np.stack(embeddings)), len(sizes))
        held = sizes[ranked].cumsum(1)
        return pd.Series([x[: max(probes, int(np.searchsorted(h, k, "right")) + 1)] for x, h in zip(ranked, held)])

    probing = written(asked.withColumn("list", F.explode(F.pandas_udf(probe, "array<long>")("embedding"))), "probes")
    asking = {x[0]: x[1] for x in probing.groupBy("list").count().collect()}
    tiles = spark.createDataFrame(
        [(i, int(n) // ROWS + 1, asking.get(i, 0) // ROWS + 1) for i, n in enumerate(sizes)], "list long, rows int, columns int"
    )

    def tiled(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row with its own part of the list, once for each part of the other side."""
        part = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return df.join(F.broadcast(tiles), "list").select(
            "vec_id", "embedding", "list", part.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, own = left.vec_id.to_numpy(), np.stack(left.embedding)
        columns, found = np.ascontiguousarray(model.stored(own).T), []
        step = max(1, PAIRS // len(ids))
        for at in range(0, len(right), step):
            some = right.iloc[at : at + step]
            asking, questions = some.vec_id.to_numpy(), np.stack(some.embedding)
            who, near = scan(model.asked(questions), columns, k + 1)
            other = asking[who] != ids[near]
            who, near = who[other], near[other]
            score = (own[near] * questions[who]).sum(1)
            order = np.lexsort((ids[near], -score, who))
            who, near, score = who[order], near[order], score[order]
            best = np.arange(len(who)) - np.searchsorted(who, who) < k
            found.append(pd.DataFrame({"query_id": asking[who[best]], "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found)

    keys = ["list", "rows", "columns"]
    pairs = tiled(stored, "rows", "columns").groupBy(*keys).cogroup(tiled(probing, "columns", "rows").groupBy(*keys))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.applyInPandas(search, result).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
