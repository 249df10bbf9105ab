"""Fill-in-the-middle examples and the boundary set behind them, against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_insights.llm.boundaries import ARRAY_MOST, SPAN, Bitmap, BoundarySet, Run, Sorted
from subscriber_insights.llm.fill_in_middle import cut_places, fill_in_middle, restored
from subscriber_insights.llm.table_queries import middle_filling_examples

#: Made-up texts: nothing, one character, several scripts, marks, half a mark, long ones.
TEXTS = [
    None, "", "x", "Grüße, 日本語 🎉 é", "a <P> b", "ends with <", "P><S", "<M", "a b\r\nc\n\n", "é" * 70_000 + "x" * 90_000,
] + [f"text {k} of some words, più o meno" for k in range(60)]
SCHEMA = "doc_id long, text string, n string, form string, output string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id: int | None, text: str) -> dict:
    chance = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, kept, order = (int(chance[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or re.search("<[PSM]>", text) or kept % 100 >= 90:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    form = "spm" if order % 100 < 20 else "psm"
    start = f"<S>{text[b:]}<P>{text[:a]}" if form == "spm" else f"<P>{text[:a]}<S>{text[b:]}"
    return {"n": n, "form": form, "prefix_chars": a, "middle_chars": b - a, "output": f"{start}<M>{text[a:b]}"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, *rows[2:5], (None, "no id", None, None, None)], SCHEMA).repartition(3)


def test_examples_match_a_plain_version_and_give_the_text_back(spark, docs):
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == docs.count()
    forms = set()
    for row in made:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        wanted = plain_example(row.doc_id, text)
        assert {k: row[k] for k in wanted} == wanted
        assert row.back == text
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_the_report(spark, docs, scratch):
    docs.where("doc_id is not null").write.parquet(f"{scratch}/documents.parquet")
    for row in middle_filling_examples(spark, scratch).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.output_sha256 == digest(plain_example(row.doc_id, text)["output"])
        assert row.restored_sha256 == digest(text)


def test_words_are_not_cut_apart(spark, docs):
    made = fill_in_middle(docs, share=100, unit=r"\S+\s*").where("form != 'plain' and doc_id >= 10").collect()
    assert len(made) == 60
    for row in made:
        cut = {0, *(x.end() for x in re.finditer(r"\S+\s*", TEXTS[row.doc_id]))}
        assert row.n == len(cut) - 1
        assert {row.prefix_chars, row.prefix_chars + row.middle_chars} <= cut


def test_another_epoch_cuts_elsewhere(docs):
    first, second = ({x.doc_id: x.output for x in fill_in_middle(docs, epoch=k).collect()} for k in (1, 2))
    assert sum(first[k] != second[k] for k in range(10, 70)) > 40


def test_select_in_every_kind_of_container():
    chance = random.Random(3)
    dense = sorted(chance.sample(range(SPAN), SPAN // 2))
    sparse = [2 * SPAN + x for x in sorted(chance.sample(range(SPAN), ARRAY_MOST))]
    run = [*range(5 * SPAN + 9, 5 * SPAN + 999)]
    offsets = dense + sparse + run
    places = BoundarySet(np.array(offsets))
    assert [type(x) for x in places.containers] == [Bitmap, Sorted, Run]
    assert places.count == len(offsets)
    assert [places.select(k) for k in range(0, len(offsets), 7)] == offsets[::7]
    assert places.select(len(offsets) - 1) == offsets[-1]


@pytest.mark.parametrize("last", [0, 1, SPAN - 1, SPAN, 3 * SPAN + 5])
def test_runs_up_to_a_place(last):
    places = BoundarySet.all_up_to(last)
    assert places.count == last + 1
    assert {places.select(k) - k for k in {0, last, last // 2, max(last - SPAN, 0)}} == {0}


def test_text_that_no_unit_covers():
    assert cut_places(b"...", re.compile("a")).count == 1
    places = cut_places("é!a-a??".encode(), re.compile("a"))
    assert [places.select(k) for k in range(places.count)] == [0, 4, 8]
