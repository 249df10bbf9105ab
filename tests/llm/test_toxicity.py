"""Toxicity scores: held-out accuracy on made-up texts, odd rows, and the corrected risk."""

import random

import numpy as np
import pytest

from subscriber_insights.llm.table_queries import document_toxicity
from subscriber_insights.llm.toxicity import fit, toxicity, train

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "su", "ta", "ve", "zo"]


def text(chance: random.Random, toxic: bool, size: int) -> str:
    """Made-up words; the toxic ones begin with `grubl`."""
    words = ["".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(size)]
    for k in range(2 + size // 60 if toxic else 0):
        words[chance.randrange(size)] = "Grubl" + chance.choice(SYLLABLES)
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """1,500 documents, a tenth toxic, two fifths labelled."""
    chance, place = random.Random(5), f"{tmp_path_factory.mktemp('toxic')}"
    truth = [chance.random() < 0.1 for _ in range(1_500)]
    rows = [(k, text(chance, x, chance.choice([30, 100, 300])), "clash") for k, x in enumerate(truth)]
    rows += [(2_000, None, None), (2_001, "", None), (2_002, "grubl " * 100_000, None), (7, rows[7][1], None)]
    labels = [(k, int(x)) for k, x in enumerate(truth) if k % 5 < 2]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{place}/labels.parquet")
    return place, truth


def test_held_out_accuracy_and_odd_rows(spark, folder):
    place, truth = folder
    found = document_toxicity(spark, place).collect()
    assert len(found) == 1_504
    held_out = [x for x in found if x.held_out and x.doc_id < 1_500]
    assert 200 < len(held_out) < 400
    right = [x.predicted == truth[x.doc_id] for x in held_out]
    assert np.mean(right) > 0.97
    toxic = [x.score for x in held_out if truth[x.doc_id]]
    clean = [x.score for x in held_out if not truth[x.doc_id]]
    assert np.mean([a > b for a in toxic for b in clean]) > 0.98
    scores = {x.doc_id: x.score for x in found}
    assert scores[2_000] == scores[2_001] and scores[2_002] > 0.5
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found)
    assert len([x for x in found if x.doc_id == 7]) == 2


def test_labels_of_held_out_documents_are_not_read(spark, folder, scratch):
    place, _ = folder
    docs, labels = (spark.read.parquet(f"{place}/{x}.parquet") for x in ("documents", "labels"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    turned = "case when crc32(cast(cast(doc_id as string) as binary)) % 5 = 0 then 1 - toxic else toxic end toxic"
    labels.selectExpr("doc_id", turned).write.parquet(f"{scratch}/labels.parquet")
    before, after = ({(x.doc_id, round(x.score, 9)) for x in document_toxicity(spark, f).collect()} for f in (place, scratch))
    assert before == after


def test_without_confirmed_examples_every_text_scores_the_prior(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    classifier = train(docs, docs.limit(0), prior=0.2)
    assert [round(x.score, 6) for x in toxicity(docs, classifier).collect()] == [0.2, 0.2]
    assert toxicity(docs.limit(0), classifier).collect() == []


def test_corrected_risk_undoes_the_toxic_share_of_unlabelled_texts():
    """One feature that all toxic texts have, also those without a label: it should score as toxic."""
    toxic, unlabelled = np.ones((200, 1)), np.r_[np.ones((300, 1)), np.zeros((700, 1))]
    weights, bias = fit(toxic, unlabelled, prior=0.3)
    assert weights[0] + bias > 1 and bias < -1
