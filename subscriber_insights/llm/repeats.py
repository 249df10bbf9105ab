"""Removal of passages that an earlier document already holds.

A repeat of 13 words covers a whole block of 7 words that starts at a multiple of 7, in
whichever document one counts. So the blocks of every document are the anchors, and every
rolling window of 7 words probes them. Windows around the hits are then extended to 13
words and compared in full, which leaves exactly the repeated passages.

Documents meet by hash in shards of bounded size. A task first settles what its own
documents share, and sends on only the first document that holds a value, so a passage
that a third of all documents repeat arrives once per task.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .shared import slices, written

SHARD_BYTES = 12_000_000
BATCH_ROWS = 2_000
BATCH_BYTES = 2_000_000
WORDS_WITH_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
OWNERS = np.dtype([("doc_id", "i8"), ("text_hash", "i8"), ("begin", "u4")])
MAIL = "shard long, owners binary, keys binary, places binary"
HITS = "bucket long, hits binary"
HIT = np.dtype([("doc_id", "i8"), ("text_hash", "i8"), ("place", "u4")])
PLACES = "doc_id long, text_hash long, places binary"
RESULT = "n_words long, n_removed long, text string"


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word; ASCII white space separates words."""
    return np.fromiter(map(xxh64_intdigest, text.encode().split()), "u8")


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of `size` words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, "u8")
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]][: len(sorted_keys)])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Places of the keys that occur more than once, in the order of their keys; most windows occur once."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    equal = np.r_[False, ordered[1:] == ordered[:-1], False]
    return order[equal[1:] | equal[:-1]] if len(keys) else order


def _spread(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.r_[starts, size]))


class Anchors:
    """First step: which windows of `block` words equal an anchor of another document."""

    def __init__(self, length: int):
        self.block = (length + 1) // 2
        self.key = np.dtype("u4")

    def windows(self, text: str, _) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = window_hashes(word_hashes(text), self.block)
        places = np.arange(len(keys), dtype="u4")
        return keys, places, places % self.block == 0

    @staticmethod
    def found(doc: np.ndarray, anchor: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Entries of a key that several documents hold, one of them as an anchor."""
        several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        return _spread(several & np.logical_or.reduceat(anchor, starts), starts, len(doc))


class Repeats:
    """Second step: which windows of `length` words also start in a document with a smaller doc_id."""

    def __init__(self, length: int):
        self.length, self.block = length, (length + 1) // 2
        self.key = np.dtype("u8")

    def windows(self, text: str, hits: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = window_hashes(word_hashes(text), self.length)
        near = covered(np.frombuffer(hits, "u4").astype("i8") - (self.length - self.block), self.length - self.block + 1, len(keys))
        places = np.flatnonzero(near).astype("u4")
        return keys[places], places, np.zeros(len(places), "?")

    @staticmethod
    def found(doc: np.ndarray, _, starts: np.ndarray) -> np.ndarray:
        return doc != _spread(np.minimum.reduceat(doc, starts), starts, len(doc))


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether each of `size` places lies in a run of `width` places from one of `starts`."""
    change = np.zeros(size + 1, "i8")
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + width, 0, size), -1)
    return change.cumsum()[:size] > 0


def _named(owners: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places of a batch as hits: document and place within it."""
    own = owners[np.searchsorted(owners["begin"], places, "right") - 1]
    hits = np.empty(len(places), HIT)
    hits["doc_id"], hits["text_hash"], hits["place"] = own["doc_id"], own["text_hash"], places - own["begin"]
    return hits


def _rows(schema: list[tuple], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, schema)], names=[n for n, _ in schema])


def _split(values: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Distinct keys, and for each the bytes of its values."""
    order = np.argsort(key, kind="stable")
    key, values = key[order], values[order]
    starts = _runs(key)
    return key[starts], [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(key)])]


FLAG = np.uint32(1 << 31)


def _bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of BATCH_BYTES of text and at most one text beyond that, as their windows take many times the space."""
    for batch in slices(batches, BATCH_ROWS):
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
        starts = _runs(np.cumsum(sizes, dtype="i8") // BATCH_BYTES)
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def _send(step, shards: int):
    """Hash the windows of each batch of documents, settle them among these, and address the rest."""

    def letter(shard, owners, keys, places):
        used = np.unique(np.searchsorted(owners["begin"], places & ~FLAG, "right") - 1)
        return {"shard": int(shard), "owners": owners[used].tobytes(), "keys": keys.tobytes(), "places": places.tobytes()}

    def run(batches):
        sent = 0
        for batch in _bounded(batches):
            begin, owners, all_keys, all_places, anchors = 0, [], [], [], []
            hits = batch.column(3).to_pylist() if batch.num_columns > 3 else [b""] * batch.num_rows
            for doc_id, text_hash, text, hit in zip(*(batch.column(k).to_pylist() for k in range(3)), hits):
                keys, places, anchor = step.windows(text, hit)
                if len(keys):
                    owners.append((doc_id, text_hash, begin))
                    all_keys.append(keys)
                    all_places.append(places + np.uint32(begin))
                    anchors.append(anchor)
                    begin += int(places[-1]) + 1
            if not owners:
                continue
            owners = np.array(owners, OWNERS)
            keys, places, anchor = (np.concatenate(x) for x in (all_keys, all_places, anchors))
            rank = np.unique(owners["doc_id"], return_inverse=True)[1].astype("u4")
            doc = np.repeat(rank, [len(x) for x in all_keys])
            del all_keys, all_places, anchors
            order = np.argsort(keys, kind="stable")
            keys, places, anchor, doc = keys[order], places[order], anchor[order], doc[order]
            starts = _runs(keys)
            settled = step.found(doc, anchor, starts)
            anchor = _spread(np.logical_or.reduceat(anchor, starts), starts, len(keys))
            first = doc == _spread(np.minimum.reduceat(doc, starts), starts, len(keys))
            sent += 1
            letters = [letter(-(TaskContext.get().partitionId() << 20) - sent, owners, keys[:0], places[settled])]
            keys, places = keys[first], places[first] | FLAG * anchor[first]
            shard = (keys >> np.uint64(32)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            shard, keys, places = shard[order], keys[order].astype(step.key), places[order]
            cuts = [*_runs(shard), len(shard)]
            letters += [letter(shard[a], owners, keys[a:b], places[a:b]) for a, b in zip(cuts, cuts[1:])]
            for x in letters:
                yield pa.RecordBatch.from_pylist([x], pa.schema([("shard", pa.int64()), *((n, pa.binary()) for n in ("owners", "keys", "places"))]))

    return run


def _meet(step, buckets: int):
    """Compare all letters of one shard, and sort what was found by document into buckets."""

    def shard(table: pa.Table) -> pa.Table:
        letters, hits = [], [np.empty(0, HIT)]
        for batch in table.to_batches():
            for k, number in enumerate(batch.column("shard").to_pylist()):
                own, keys, places = (
                    np.frombuffer(batch.column(name)[k].as_buffer(), kind)
                    for name, kind in (("owners", OWNERS), ("keys", step.key), ("places", "u4"))
                )
                if number < 0:
                    hits.append(_named(own, places))
                else:
                    letters.append((own, keys, places))
        if letters:
            ranks = np.unique(np.concatenate([own["doc_id"] for own, _, _ in letters]), return_inverse=True)[1].astype("u4")
            ends = np.cumsum([0, *(len(places) for _, _, places in letters)])
            keys, doc, anchor = np.empty(ends[-1], step.key), np.empty(ends[-1], "u4"), np.empty(ends[-1], "?")
            first = 0
            for (own, some, places), a, b in zip(letters, ends, ends[1:]):
                keys[a:b], anchor[a:b] = some, places & FLAG > 0
                doc[a:b] = ranks[first + np.searchsorted(own["begin"], places & ~FLAG, "right") - 1]
                first += len(own)
            order = _repeated(keys)
            found = np.sort(order[step.found(doc[order], anchor[order], _runs(keys[order]))]) if len(order) else order
            cuts = np.searchsorted(found, ends)
            for (own, _, places), begin, a, b in zip(letters, ends, cuts, cuts[1:]):
                hits.append(_named(own, places[found[a:b] - begin] & ~FLAG))
        found = np.concatenate(hits)
        mixed = found["doc_id"].view("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        schema = [("bucket", pa.int64()), ("hits", pa.binary())]
        return pa.Table.from_batches([_rows(schema, _split(found, (mixed % np.uint64(buckets)).view("i8")))])

    return shard


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with all its places."""
    hits = np.frombuffer(b"".join(table.column("hits").to_pylist()), HIT)
    owner = np.ascontiguousarray(hits[["doc_id", "text_hash"]]).astype([("doc_id", "i8"), ("text_hash", "i8")])
    order = np.lexsort((hits["place"], owner["text_hash"], owner["doc_id"]))
    owner, places = owner[order], hits["place"][order]
    starts = _runs(owner)
    parts = [places[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(places)])]
    schema = [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("places", pa.binary())]
    return pa.Table.from_batches([_rows(schema, [owner["doc_id"][starts], owner["text_hash"][starts], parts])])


def _exchange(docs: DataFrame, step, shards: int) -> DataFrame:
    found = docs.mapInArrow(_send(step, shards), MAIL).groupBy("shard").applyInArrow(_meet(step, shards), HITS)
    return written(found.groupBy("bucket").applyInArrow(_gather, PLACES), "repeats")


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word in a run of `length` words that also starts in a document with a smaller doc_id.

    Words are separated by ASCII white space and compared unchanged. Runs are judged on the
    input, so a passage stays in the first document that holds it. Returns the columns of
    `docs` with `text` replaced by what is left (white space between kept words stays), in a
    struct `document`, and n_words and n_removed. Texts without repeats, and null texts,
    stay as they are; rows with a null doc_id neither lose words nor cause losses; repeated
    rows are treated alike. An empty table gives none.

    A hash of 64 bits and the shard stands for a run of words: among 10^13 words one wrong
    match is to be expected less than once.
    """
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    known = keyed.drop("document").where("doc_id is not null and text is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    hits = _exchange(known, Anchors(length), shards)
    removed = _exchange(known.join(hits, ["doc_id", "text_hash"]).select(*known.columns, "places"), Repeats(length), shards)

    @F.pandas_udf(RESULT)
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, p, length) for t, p in zip(texts, places)], columns=["n_words", "n_removed", "text"])

    left = keyed.join(removed, ["doc_id", "text_hash"], "left").withColumn("left", cut("text", "places"))
    return left.select(
        F.col("document").withField("text", F.col("left.text")).alias("document"), "left.n_words", "left.n_removed"
    )


def _cut(text: str | None, places, length: int) -> tuple[int, int, str | None]:
    raw = (text or "").encode()
    n_words = len(raw.split())
    if not places:
        return n_words, 0, text
    gone = covered(np.frombuffer(places, "u4").astype("i8"), length, n_words)
    kept = [word for word, lost in zip(WORDS_WITH_SPACE.findall(raw), gone.tolist()) if not lost]
    return n_words, int(gone.sum()), b"".join(kept).decode()
