"""The tree of digests and its proofs against a plain version."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from subscriber_insights.llm.manifest import descend, folded, grow, leaf_digest, manifest
from subscriber_insights.llm.table_queries import proven_documents


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], width: int = 8) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on every level."""
    proofs, nodes, own = [[] for _ in leaves], leaves, [*range(len(leaves))]
    while len(nodes) > 1:
        rows = [nodes[k : k + width] for k in range(0, len(nodes), width)]
        for k, at in enumerate(own):
            row, digit = rows[at // width], at % width
            proofs[k].append(("".join(row[:digit]), "".join(row[digit + 1 :])))
            own[k] = at // width
        nodes = [H(*row) for row in rows]
    return nodes[0], proofs


def plain_leaf(*values) -> str:
    return H(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


SIZES = {None: 1, "de": 8, "en": 530, "fr": 9, "é": 64, "zz": 65}


def rows_of(sizes: dict) -> list[tuple]:
    """Made-up documents: null texts, capital letters, ids in no order, negative ids."""
    rows, doc_id = [], -40
    for lang, size in sizes.items():
        for k in range(size):
            text = None if k % 11 == 5 else "" if k % 11 == 6 else f"Text ÀB {k}"
            rows.append((doc_id, text, lang, None if k % 3 else "src", None if k % 7 == 0 else k))
            doc_id += 3
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [SIZES, {"en": 1}, {"en": 70}, {}], ids=str)
def test_proofs_match_a_plain_version(spark, scratch, sizes):
    rows = rows_of(sizes)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = {x.doc_id: x for x in proven_documents(spark, scratch).collect()}
    assert len(found) == len(rows)

    groups = {}
    for doc_id, text, lang, source, n in sorted(rows, key=lambda x: x[0]):
        groups.setdefault(lang, []).append((doc_id, text, plain_leaf(doc_id, source, lang, n, text)))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([x[2] for x in groups[lang]]) for lang in langs}
    if langs:
        root, upper = plain_tree([trees[lang][0] for lang in langs])
    for lang, above in zip(langs, upper if langs else []):
        for (doc_id, text, leaf), below in zip(groups[lang], trees[lang][1]):
            row, siblings = found[doc_id], "".join(a + b for a, b in below + above)
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf, trees[lang][0], root, H(siblings))
            altered = text and text.translate({c: c + 32 for c in range(65, 91)}) != text
            changed = bool(altered) and zlib.crc32(str(doc_id).encode()) % 3 == 0
            assert row.verified is not changed
            assert (row.folded_root == root) is not changed


def test_proofs_of_wanted_leaves_only(spark):
    leaves = spark.range(300).select(F.lit("a").alias("group"), "id", leaf_digest(F.col("id")).alias("digest"))
    forest = grow(leaves, width=4)
    root = forest.trees.first().root
    wanted = forest.leaves.where("id in (0, 17, 299)")
    found = descend(forest, wanted=wanted).collect()
    whole = {x.id: x for x in descend(forest).collect()}
    assert len(whole) == 300 and {x.id: x.path for x in found} == {k: whole[k].path for k in (0, 17, 299)}
    assert descend(forest, wanted=wanted).where(folded(F.col("digest"), F.reverse("path")) != root).count() == 0


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [("a", 1, H("x"), "k")] * 20 + [("a", None, H("y"), "k"), (None, None, H("x"), "k")] + [("b", 1, H("x"), "k")] * 20
    leaves = spark.createDataFrame(rows, "group string, id long, digest string, height string").withColumnRenamed("height", "note")
    found = manifest(leaves).collect()
    assert len(found) == len(rows)
    a, _ = plain_tree([H("y")] + [H("x")] * 20)
    b, _ = plain_tree([H("x")] * 20)
    root, _ = plain_tree([H("x"), a, b])
    assert {x.group_root for x in found} == {H("x"), a, b} and {x.root for x in found} == {root}
    assert {x.note for x in found} == {"k"}
    kept = manifest(leaves).select(folded(F.col("digest"), F.col("proof")).alias("root")).distinct().collect()
    assert [x.root for x in kept] == [root]
