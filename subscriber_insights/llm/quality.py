"""Quality rules whose cutoffs follow each language and source.

Every document gets a few shares (symbols, repeated lines, word length). Their
distribution per language and source is kept as a quantile sketch: counts of buckets that
grow by a constant factor, so any quantile has a known relative error, sketches merge by
adding counts, and the result does not depend on how rows were split over tasks. A
document fails if a share lies far outside the middle half of its group, which is backed by
its language and the whole corpus.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .repeats import covered, window_hashes, word_hashes
from .shared import written

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
GROWTH = 1.02
FENCE = 3
#: By how much a share may exceed the fence: symbols a word, share of repeated lines, characters a word.
MARGINS = {"symbol_rate": 0.1, "dup_line_share": 0.4, "mean_word_chars": 5.0}
#: By how much a group's cutoff may exceed the corpus-wide one.
LEEWAY = {"symbol_rate": 1.0, "dup_line_share": 0.3, "mean_word_chars": float("inf")}
#: How many documents of its language count in each group, and of the corpus in each language.
PRIOR = 20


def measure(text: str | None) -> tuple[int, ...]:
    """Counts of one text, in the order of MEASURES; ASCII white space separates words."""
    text = text or ""
    words = word_hashes(text)
    runs = window_hashes(words, 5)
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = covered(np.flatnonzero(count[place] > 1), 5, len(words)).sum()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len({*lines}), int(repeated), len(lines)


def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(x) for x in texts], columns=[x.split()[0] for x in MEASURES.split(", ")])


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts and group of each row: lang, source, counts, and the columns `keep` in a struct `document`."""
    return docs.select(F.struct(*(keep or ["*"])).alias("document"), "lang", "source", F.pandas_udf(_measured, MEASURES)("text").alias("counts"))


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"counts.{part}"), F.col(f"counts.{whole}")), F.lit(0.0))
    return {
        "symbol_rate": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "mean_word_chars": share("word_chars", "n_words"),
    }


def sketches(rows: DataFrame) -> DataFrame:
    """Quantile sketches of `measured` rows: lang, source, share, bucket, documents. Add `documents` to merge."""
    pairs = F.explode(F.create_map(*(x for name, value in _shares().items() for x in (F.lit(name), value))))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log(GROWTH, "value"))).otherwise(F.lit(-(2**31)))
    return (
        rows.select("lang", "source", pairs.alias("share", "value"))
        .groupBy("lang", "source", "share", bucket.cast("int").alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def _merged(sketch: DataFrame, *group: str) -> DataFrame:
    return sketch.groupBy(*group, "share", "bucket").agg(F.sum("documents").alias("documents"))


def _scaled(sketch: DataFrame, *group: str) -> DataFrame:
    """Each group's sketch as one of PRIOR documents, evenly spaced by rank; it has at most PRIOR rows a share."""
    whole = Window.partitionBy(*group, "share")
    below, total = F.sum("documents").over(whole.orderBy("bucket")), F.sum("documents").over(whole)
    place = lambda count: F.floor(PRIOR * count / total + 0.5)
    documents = (place(below) - place(below - F.col("documents"))).alias("documents")
    return sketch.select(*group, "share", "bucket", documents).where("documents > 0")


def _backed(sketch: DataFrame, prior: DataFrame, group: list[str], within: list[str]) -> DataFrame:
    """Add to each group's sketch the `prior` that has the same values in `within`."""
    prior = prior.select(*(F.col(x).alias(f"of_{x}") for x in within), "bucket", "documents")
    same = [F.col(x).eqNullSafe(F.col(f"of_{x}")) for x in within]
    added = sketch.select(*group, "share").distinct().join(prior, same).select(*group, "share", "bucket", "documents")
    return _merged(sketch.select(*added.columns).unionByName(added), *group)


def _fences(sketch: DataFrame, *group: str) -> DataFrame:
    """Median, and third quartile plus FENCE times the distance between the quartiles, of each share."""
    whole = Window.partitionBy(*group, "share")
    below, total = F.sum("documents").over(whole.orderBy("bucket")), F.sum("documents").over(whole)
    value = F.when(F.col("bucket") == -(2**31), 0.0).otherwise(2 * F.pow(F.lit(GROWTH), "bucket") / (GROWTH + 1))
    ranked = sketch.select(*group, "share", value.alias("value"), (below / total).alias("rank"))
    quantile = lambda q: F.min(F.when(F.col("rank") >= q, F.col("value")))
    low, high = quantile(0.25), quantile(0.75)
    return ranked.groupBy(*group, "share").agg(quantile(0.5).alias("median"), (high + FENCE * (high - low)).alias("fence"))


def cutoffs(sketch: DataFrame) -> DataFrame:
    """One row per language and source with the largest share that passes, for each of the shares.

    The cutoff is the group's fence plus a margin, so a group whose documents are all alike
    does not reject small changes. PRIOR documents of the language count in every group, and
    PRIOR of the whole corpus in every language, so a few documents cannot set their own
    cutoff. Word length is compared within a language only: some are written without spaces.

    Junk may be a large part of a source. A cutoff therefore exceeds the corpus-wide one only
    as far as the group's median lies above the corpus's, and by no more than LEEWAY: a
    source of tables or code passes, and the bad half of a source does not.
    """
    sketch = sketch.select("lang", "source", "share", "bucket", "documents")
    corpus = _merged(sketch)
    common = _scaled(corpus).where(F.col("share") != "mean_word_chars")
    languages = _backed(_merged(sketch, "lang"), common, ["lang"], ["share"])
    groups = _backed(sketch, _scaled(languages, "lang"), ["lang", "source"], ["lang", "share"])
    whole = _fences(corpus).select("share", F.col("median").alias("usual"), F.col("fence").alias("bound"))
    found = _fences(groups, "lang", "source").join(F.broadcast(whole), "share")
    above = FENCE * F.greatest(F.col("median") - F.col("usual"), F.lit(0.0))
    cutoff = lambda name: F.least("fence", F.col("bound") + F.least(above, F.lit(LEEWAY[name]))) + MARGINS[name]
    return found.groupBy("lang", "source").agg(*(F.max(F.when(F.col("share") == name, cutoff(name))).alias(name) for name in MARGINS))


def _limits(rows: DataFrame) -> DataFrame:
    """Cutoffs of `measured` rows, which are read once."""
    return written(cutoffs(written(sketches(rows), "sketches")), "cutoffs")


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept` to `measured` rows.

    The base rule fails texts of under 10 words and those in which more than a fifth of the
    words lies in repeated runs of five.
    """
    words = F.col("counts.n_words")
    base = (words < 10) | (100 * F.col("counts.n_repeat_words") > 20 * words)
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*MARGINS).alias("limits"))
    within = F.lit(True)
    for name, value in _shares().items():
        within &= value <= F.col(f"limits.{name}")
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("document", "counts", base.alias("base_failed"), (~base & within).alias("kept"))


def verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document by `doc_id`.

    Reads doc_id, text, lang and source. A null text has no words and fails. Null languages
    and sources are groups of their own, and repeated rows count and are judged one by one.
    """
    rows = written(measured(docs, "doc_id"), "measures")
    found = judged(rows, _limits(rows))
    return found.select("document.doc_id", F.col("counts").dropFields("n_lines").alias("c"), "base_failed", "kept").select(
        "doc_id", "c.*", "base_failed", "kept"
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass, with all their columns; texts are measured twice and never shuffled."""
    limits = _limits(measured(docs))
    return judged(measured(docs), limits).where("kept").select("document.*")
