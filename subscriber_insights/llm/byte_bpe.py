"""Byte-level BPE by the ranks of a .tiktoken file.

A pre-token that is itself in the vocabulary is found by one probe of a minimal perfect
hash. Any other is merged: a heap yields the pair of lowest rank, leftmost first, and the
bytes form a linked list, so a merge touches only its neighbours.
"""

import base64
import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from .shared import slices
from .word_cache import WordCache

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
WORD = 2**64 - 1


class PerfectHash:
    """Minimal perfect hash of byte strings: as many slots as keys, and one probe per lookup.

    Keys fall into buckets; each bucket, largest first, gets the first displacement that
    sends its keys to free slots. A bucket of one key names its slot directly (as -1 - slot).
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.n_buckets = len(keys), len(keys) // 2 + 1
        self.shift, self.slots = [0] * self.n_buckets, [-1] * self.size
        self.keys = keys
        buckets: dict[int, list[tuple[int, int]]] = {}
        for k, key in enumerate(keys):
            h = xxh64_intdigest(key)
            buckets.setdefault(h % self.n_buckets, []).append((h, k))
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(members) == 1:
                if free is None:
                    free = [s for s, k in enumerate(self.slots) if k < 0]
                slot = free.pop()
                self.shift[bucket], self.slots[slot] = -1 - slot, members[0][1]
                continue
            shift, places = 0, []
            while len({*places}) < len(members) or any(self.slots[p] >= 0 for p in places):
                shift += 1
                places = [self._place(h, shift) for h, _ in members]
            self.shift[bucket] = shift
            for place, (_, k) in zip(places, members):
                self.slots[place] = k

    def _place(self, h: int, shift: int) -> int:
        mixed = (h ^ (shift * 0x9E3779B97F4A7C15)) & WORD
        return ((mixed * 0xD6E8FEB86659FD93 & WORD) >> 32) % self.size

    def find(self, key: bytes) -> int:
        """Number of `key` among the keys, or -1."""
        if not self.size:
            return -1
        h = xxh64_intdigest(key)
        shift = self.shift[h % self.n_buckets]
        k = self.slots[-1 - shift if shift < 0 else self._place(h, shift)]
        return k if k >= 0 and self.keys[k] == key else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary; `tokens` maps byte strings to ranks."""

    def __init__(self, tokens: dict[bytes, int]):
        self.table, self.ids = PerfectHash([*tokens]), [*tokens.values()]
        self.ranks = tokens
        self.bytes_of = {rank: token for token, rank in tokens.items()}
        self.encode = WordCache(lambda texts: [self._words(x) for x in texts])

    def _words(self, text: str) -> bytes:
        ids: list[int] = []
        for word in SPLIT.findall(text):
            token = word.encode()
            k = self.table.find(token)
            ids += self.merged(token) if k < 0 else [self.ids[k]]
        return np.array(ids, "<u4").tobytes()

    def merged(self, word: bytes) -> list[int]:
        """Ids of `word` after merging pairs by rank. Slices are named by start and end."""
        n, rank_of = len(word), self.ranks.get
        end, before = [*range(1, n + 1)], [*range(-1, n)]
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapify(heap)
        alive = bytearray(b"\1") * n
        while heap:
            _, left, stop = heappop(heap)
            if not alive[left] or (middle := end[left]) >= n or end[middle] != stop:
                continue
            alive[middle], end[left] = 0, stop
            if stop < n:
                before[stop] = left
                if (rank := rank_of(word[left : end[stop]])) is not None:
                    heappush(heap, (rank, left, end[stop]))
            if left and (rank := rank_of(word[before[left] : stop])) is not None:
                heappush(heap, (rank, before[left], stop))
        return [self.ranks[word[i : end[i]]] for i in range(n) if alive[i]]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary of a .tiktoken file, once per worker process."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def coded(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Reads `doc_id` and `text`; a null text counts as empty and has no tokens. Repeated rows
    are coded each on their own. The ids are digested as little-endian unsigned 32-bit numbers.
    """

    def run(batches):
        bpe = load(ranks)
        for some in slices(batches):
            texts = bpe.encode([x or "" for x in some.column(1).to_pylist()])
            digests = [[hashlib.sha256(x).hexdigest() for x in y] for y in (texts, map(bpe.decode, texts))]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([len(x) // 4 for x in texts], pa.int64()), *map(pa.array, digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        bpe.encode.trim(100_000)

    return docs.select("doc_id", "text").mapInArrow(run, CODED)
