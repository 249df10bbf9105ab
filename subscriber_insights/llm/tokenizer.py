"""Whole texts to token ids with a tokenizer file of the `tokenizers` library."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np

from .word_cache import WordCache

#: A word with the space or line break before it. Tokenizers never join text across these places.
WORD = re.compile(r"[ \n]\S+")
#: Words joined to one text, which costs less than a text each; longer texts outgrow the processor's caches,
#: and fewer words than FEW are not worth joining.
TOGETHER, FEW = 300, 50
#: Joined texts that are encoded in one call, which bounds the memory of their results.
TEXTS = 60


@lru_cache(maxsize=2)
def text_encoder(path: str) -> WordCache:
    """Encoder of texts to little-endian unsigned 32-bit ids, one per worker process.

    No special tokens are added, and their spellings in a text count as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, "i8")
    for token, i in vocabulary.items():
        sizes[i] = len(token.removesuffix(suffix))

    def one_by_one(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def cut(words: list[str], found: list[int]) -> list[bytes] | None:
        """Ids of each of `words`, cut from those of all where the bytes they stand for end with a word."""
        ids = np.array(found, "<u4")
        plain = " ".join([x[1:] for x in words])
        parts = (tokenizer.normalizer.normalize_str(plain) if tokenizer.normalizer else plain).encode().split(b" ")
        ends, reached = np.cumsum([*map(len, parts)]), np.cumsum(sizes[ids])
        if len(parts) != len(words) or not len(ids):
            return None
        if reached[-1] != ends[-1]:  # tokens include the space before a word
            ends += np.arange(1, len(ends) + 1)
        last = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[last] != ends).any():
            return None
        cuts, all_ids = ((last + 1) * 4).tolist(), ids.tobytes()
        return [all_ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def joined(words: list[str], together: int = TOGETHER) -> Iterator[bytes]:
        """Encode words in groups, each as one text.

        Where a group's bytes do not add up, as a tokenizer may drop or replace some, smaller ones are tried.
        """
        if together < FEW or len(words) < FEW:
            yield from one_by_one(words)
            return
        groups = [words[k : k + together] for k in range(0, len(words), together)]
        for k in range(0, len(groups), TEXTS):
            some = groups[k : k + TEXTS]
            for group, x in zip(some, tokenizer.encode_batch_fast([*map("".join, some)], add_special_tokens=False)):
                ids = cut(group, x.ids)
                yield from joined(group, together // 2) if ids is None else ids

    def encode(texts: list[str]) -> list[bytes]:
        is_word = [WORD.fullmatch(x) is not None for x in texts]
        words = [*compress(texts, is_word)]
        found = joined(words)
        others = iter(one_by_one([x for x, word in zip(texts, is_word) if not word]))
        return [next(found if word else others) for word in is_word]

    return WordCache(encode)
