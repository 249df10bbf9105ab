"""Token ids of whole texts, through a bounded cache of words.

A text is cut before each space that a visible character follows, and before a line break
between two visible characters. Byte-level and word-level BPE never join text across such
places, so encoding the pieces one by one gives the ids of the whole text, and most pieces
have been met before. Arrow cuts the texts, finds the different words and puts the ids
together, so that Python handles each word once for many texts.
"""

import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import count, islice
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r" (?=\S)")
#: White space other than the space and the line break.
OTHER_SPACES = "".join(x for x in map(chr, range(0x3001)) if x.isspace() and x not in " \n")
#: Marks that never share a token with a letter before them, so a word is encoded once with and without them.
MARKS = punctuation
MOST_WORDS = 600_000


@cache
def stands_alone(letter: str) -> bool:
    """Whether marks after this letter have tokens of their own.

    Tokenizers may compose and lower-case a text first. Some letters then end in a combining
    mark, which is no letter and joins the mark after it.
    """
    plain = normalize("NFC", normalize("NFC", letter).lower())
    return len(plain) == 1 and plain.isalpha()


def pieces(texts: list[str]) -> pa.ListArray:
    """Parts of each text. A space stood before each but the first and those that begin with a line break."""
    marked = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n")
    parts = pc.split_pattern(marked, " ")
    odd = np.flatnonzero(pc.match_substring_regex(marked, f"  |\n |[{OTHER_SPACES}]"))
    if not len(odd):
        return parts
    order = np.arange(len(texts))
    order[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([parts, pa.array([CUT.split(texts[k]) for k in odd], parts.type)]).take(pa.array(order))


class WordCache:
    """Encodes texts to bytes, asking `encode` only for pieces that are not cached.

    `encode` turns a list of strings into one bytes object each. Once `most` words are
    cached, the later half makes room for others; this bounds the memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self.places: dict[str, int] = {}
        self.ids = pa.array([], pa.large_binary())

    def trim(self, kept: int) -> None:
        """Keep `kept` words at most, those met first, which are mostly the common ones."""
        if len(self.places) > kept:
            self.places = dict(islice(self.places.items(), kept))
            self.ids = self.ids.take(pa.array(np.arange(kept)))

    def _add(self, words: Iterable[str], ids: pa.Array) -> None:
        self.places.update(zip(words, count(len(self.places))))
        self.ids = pa.concat_arrays([self.ids, ids])

    def _places(self, words: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, words), "i8")

    def _learn(self, words: list[str], firsts: list[str]) -> list[bytes]:
        """Cache those words that are new; return the ids of `firsts`, which no space precedes."""
        new = [x for x in words if x not in self.places]
        stems = {x: stem for x in new if x[-1:] in MARKS and stands_alone((stem := x.rstrip(MARKS))[-1:])}
        marks = [x[len(stem) :] for x, stem in stems.items()]
        number = dict(zip(dict.fromkeys(marks), count()))
        asked = [x for x in dict.fromkeys(stems.get(x, x) for x in new) if x not in self.places]
        found = [*self.encode([*number, *firsts, *(x if x[:1] == "\n" else f" {x}" for x in asked)])]
        ends, rest = pa.array(found[: len(number)], pa.large_binary()), len(number) + len(firsts)
        self._add(asked, pa.array(found[rest:], pa.large_binary()))
        heads = self.ids.take(pa.array(self._places(stems.values())))
        tails = ends.take(pa.array([number[x] for x in marks], pa.int64()))
        self._add(stems, pc.binary_join_element_wise(heads, tails, pa.scalar(b"", pa.large_binary())))
        return found[len(number) : rest]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.places) > self.most:
            self.trim(self.most // 2)
        parts = pieces(texts)
        starts, flat = parts.offsets.to_numpy(), parts.values
        later = np.ones(len(flat), bool)
        later[starts[:-1]] = False
        words = flat.filter(pa.array(later)).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts = self._learn(different, flat.take(pa.array(starts[:-1])).to_pylist())
        found = self.ids.take(pa.array(self._places(different)[words.indices.to_numpy()]))
        _, offsets, ids = found.buffers()
        ends = np.frombuffer(offsets, "i8")[starts - np.arange(len(starts))].tolist() if len(found) else [0] * len(starts)
        ids = memoryview(ids or b"")
        return [first + ids[a:b] for first, a, b in zip(firsts, ends, ends[1:])]
