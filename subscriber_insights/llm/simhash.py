"""Near duplicates by SimHash: fingerprints that differ in few bits.

Texts with the same fingerprint are folded first, so a large group of copies is one value.
Values within two bits of each other agree in two of four 16-bit quarters, so they meet
under at least one of six keys. Values under a key are compared bit-sliced: the candidates'
bits are stored as planes, 64 candidates to a machine word, and carry-save counters add up
the differences of all of them at once, until every candidate of a block is too far away.
A key yields a spanning forest of its links, never all pairs.
"""

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .shared import slices, written

SEED = 42
QUARTERS = 0xFFFF
BLOCK = 512


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the text's shingles of `words` words, with ASCII letters lower-cased.

    Words are separated by ASCII white space. A shorter text is one shingle; a text without
    words, or null, has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxh64_intdigest(b" ".join(found), SEED)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxh64_intdigest(x, SEED) for x in shingles], ">u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view("u1")).reshape(-1, 64).sum(0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """`doc_id` and the fingerprint (as a signed long) of each row."""

    def run(batches):
        for some in slices(batches):
            found = np.array([fingerprint(x.as_py(), words) for x in some.column(1)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of 64-bit values: row b holds bit b of all values, 64 values to a word."""
    bits = np.unpackbits(values.astype(">u8").view("u1").reshape(-1, 8), axis=1)
    bits = np.vstack([bits, np.zeros((-len(bits) % 64, 64), "u1")])
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close(queries: np.ndarray, candidates: np.ndarray, radius: int = 2) -> np.ndarray:
    """Matrix of whether queries[i] and candidates[j] differ in at most `radius` (1 or 2) bits."""
    stored = planes(candidates)
    ones, twos, more = (np.zeros((len(queries), stored.shape[1]), "u8") for _ in range(3))
    for b in range(64):
        flip = -(queries >> np.uint64(63 - b) & np.uint64(1))
        differs = stored[b] ^ flip[:, None]
        carry = ones & differs
        ones ^= differs
        more |= twos & carry
        twos ^= carry
        far = more | twos & (ones if radius == 2 else twos)
        if b % 8 == 7 and (~far).max() == 0:
            break
    return np.unpackbits((~far).view("u1"), axis=1, bitorder="little")[:, : len(candidates)].view("?")


def tiles(starts: list[int], size: int):
    """Squares of the comparison: short neighbouring runs together, a long run block by block."""
    begin, stops = 0, [*starts[1:], size]
    for stop, after in zip(stops, [*stops[1:], size + BLOCK + 1]):
        if after - begin > BLOCK:
            for x in range(begin, stop, BLOCK):
                for y in range(begin, x + 1, BLOCK):
                    yield slice(begin, stop), slice(x, min(x + BLOCK, stop)), slice(y, min(y + BLOCK, stop))
            begin = stop


def linked(values: np.ndarray, starts: list[int], radius: int = 2) -> np.ndarray:
    """For each value the place of the first one it is linked with, given where runs of equal keys start."""
    label = np.arange(len(values))
    for whole, x, y in tiles(starts, len(values)):
        near = close(values[x], values[y], radius)
        if x == y:
            near = np.tril(near, -1)
        for i in np.flatnonzero(near.any(1)):
            met = np.unique(np.append(label[y][near[i]], label[x][i]))
            if len(met) > 1:
                group = label[whole]
                group[np.isin(group, met)] = met[0]
    return label


def _links(radius: int):
    """Links within runs of equal keys; a run may go on from batch to batch."""

    def run(batches):
        kept = [np.empty(0, "i8")] * 3
        for batch in chain(batches, [None]):
            new = [np.asarray(x) for x in batch.columns] if batch else [x[:0] for x in kept]
            keys, values, docs = (np.concatenate(x) for x in zip(kept, new))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            ready = int(starts[-1]) if batch and len(starts) else len(keys)
            kept = [x[ready:] for x in (keys, values, docs)]
            sizes = np.diff(np.r_[starts, len(keys)])
            met = np.flatnonzero((np.repeat(sizes, sizes) > 1)[:ready])
            if len(met):
                own = keys[met]
                label = linked(values[met].view("u8"), np.flatnonzero(np.r_[True, own[1:] != own[:-1]]).tolist(), radius)
                found = label != np.arange(len(met))
                ids = docs[met]
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[label[found]])], names=["a", "b"])

    return run


def close_groups(values: DataFrame, radius: int = 2) -> DataFrame:
    """Group distinct fingerprints (fingerprint, doc_id) whose chains of links are at most `radius` bits each.

    Returns (node, root): the doc_id of each fingerprint that is not the smallest of its
    group, and the smallest.
    """
    if radius not in (1, 2):
        raise ValueError("four quarters find distances of one or two bits")
    bits = F.col("fingerprint")
    masks = [sum(QUARTERS << 16 * q for q in pair) for pair in combinations(range(4), 2)]
    keys = F.array(*(F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for k, m in enumerate(masks)))
    met = values.select(F.explode(keys).alias("key"), "fingerprint", "doc_id").repartition("key")

    return components(met.sortWithinPartitions("key").mapInArrow(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    Reads `doc_id` and `text`. Documents are linked if their fingerprints differ in at most
    `radius` bits, and `component_id` is the smallest doc_id that links lead to. Null and
    empty texts have the fingerprint zero and are linked like any other. Rows with a null
    doc_id get a fingerprint and no component. An empty table gives none.
    """
    own = written(fingerprints(docs, words), "fingerprints")
    values = own.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    values = written(values, "distinct-fingerprints")
    roots = close_groups(values, radius).withColumnRenamed("node", "doc_id")
    named = values.join(roots, "doc_id", "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )
    named = written(named, "fingerprint-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return own.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), component
    )


def one_per_group(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id.

    Rows that share a doc_id stay or go together, and rows with a null doc_id are kept.
    """
    groups = near_duplicates(docs, words, radius)
    others = written(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti")
