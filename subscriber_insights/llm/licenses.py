"""License notices in documents: exact phrases, and an exact set-similarity join with templates.

The words of the templates are ordered by how many text blocks of the corpus hold them,
rare ones first. A block that holds enough of a template must hold one of the template's
first few words in that order, so most blocks are ruled out by one lookup. Length and the
position of the first common word rule out most others, and the rest are counted in full.
"""

from collections import Counter
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import slices

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that public licenses ask for or are known by, with the label each stands for.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
THRESHOLD = 0.9
#: ASCII characters that are neither letters nor digits separate words.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FOUND = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words_of(text: bytes) -> list[bytes]:
    """Words with ASCII letters lower-cased."""
    return text.lower().translate(SEPARATORS).split()


def blocks(text: bytes) -> list[bytes]:
    """Paragraphs: parts between empty lines."""
    return text.replace(b"\r\n", b"\n").split(b"\n\n")


def phrase_places(words: list[bytes], phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """Where each phrase starts, counted in words, with its label."""
    text, found = b" %b " % b" ".join(words), []
    for phrase, label in phrases.items():
        wanted = b" %b " % phrase.encode()
        at, before, place = text.find(wanted), 0, 0
        while at >= 0:
            place, before = place + text.count(b" ", before, at), at
            found.append((place, label))
            at = text.find(wanted, at + 1)
    return found


class TemplateIndex:
    """Templates with their words in order of frequency, and an index of their first words."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float):
        sets = {label: {*words_of(text.encode())} for label, text in templates.items()}
        order = sorted(set().union(*sets.values()), key=lambda w: (frequency.get(w, 0), w))
        self.place = {w: k for k, w in enumerate(order)}
        self.sets = {label: sorted(map(self.place.get, x)) for label, x in sets.items() if x}
        self.needed = {label: ceil(threshold * len(x) - 1e-9) for label, x in self.sets.items()}
        self.first: dict[int, list[tuple[str, int]]] = {}
        for label, x in self.sets.items():
            for k in range(len(x) - self.needed[label] + 1):
                self.first.setdefault(x[k], []).append((label, k))

    def matches(self, words: set[bytes]) -> dict[str, float]:
        """Templates of which the block holds at least the threshold, and what share it holds."""
        block = sorted(self.place[w] for w in words & self.place.keys())
        found, seen = {}, set()
        for j, word in enumerate(block):
            for label, k in self.first.get(word, ()):
                template, needed = self.sets[label], self.needed[label]
                if label in seen or len(block) < needed:
                    continue
                seen.add(label)  # the first common word: none before it is shared
                if 1 + min(len(template) - k, len(block) - j) - 1 >= needed:
                    shared = len({*template}.intersection(block))
                    if shared >= needed:
                        found[label] = shared / len(template)
        return found


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many text blocks of all documents each word of `vocabulary` stands; bounded by its size."""

    def run(batches):
        counts = Counter()
        for some in slices(batches):
            for text in some.column(0):
                for block in blocks((text.as_py() or "").encode()):
                    counts.update(vocabulary.intersection(words_of(block)))
        yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return {bytes(word): n for word, n in rows}


def license_scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """License labels of every document.

    Reads `doc_id` and `text`. Returns n_words, the places where a phrase's words stand
    (n_base, first_word, last_word), the phrases' labels, these with the labels of all
    templates that some text block holds to at least `threshold`, and the highest share
    held as `score` (0 if none). Null and empty texts have no words and no labels; repeated
    rows are scanned one by one. The templates are a fixed, small table that goes to all tasks.
    """
    vocabulary = frozenset(w for text in templates.values() for w in words_of(text.encode()))
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary), threshold)

    def scan(text: str | None) -> tuple:
        raw, matches = (text or "").encode(), {}
        for block in blocks(raw):
            for label, share in index.matches({*words_of(block)}).items():
                matches[label] = max(share, matches.get(label, 0))
        words = words_of(raw)
        places = phrase_places(words)
        starts, base = [x for x, _ in places], {x for _, x in places}
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | matches.keys())), max(matches.values(), default=0.0),
        )

    def run(batches):
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = [x.split()[0] for x in FOUND.split(", ")]
        for some in slices(batches):
            columns = zip(*(scan(x.as_py()) for x in some.column(1)))
            yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)
