"""Vectors, pages and conversations: recall against all pairs, round trips, and odd rows."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from subscriber_insights.llm import neighbours, preferences, warc
from subscriber_insights.llm.table_queries import archived_pages

TURN = "conv_id long, turn long, role string, text string"


def test_nearest_vectors_against_all_pairs(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 24)) * random.uniform(0.5, 2, size=(600, 1))
    vectors[200:260] = vectors[7]  # one common vector
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0], [None] * 24]
    rows = [(k, x) for k, x in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    assert [x.rank for x in found] == [1, 2, 3, 4, 5] * 30
    hits = 0
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        order = [int(x) for x in np.lexsort((np.arange(600), -score.round(9))) if x != q][:5]
        own = [x for x in found if x.query_id == q]
        assert np.allclose([x.score for x in own], score[[x.vec_id for x in own]])
        hits += len({*order} & {x.vec_id for x in own})
    assert hits >= 0.9 * 150
    assert neighbours.nearest(table.where("false"), table).count() == 0


def test_archives_round_trip_and_skip_unwanted_records(spark, scratch):
    long_page = "<p>" + "é\r\n" * 60_000
    rows = [(3, "http://a/\r\nX: y", "same"), (1, None, "same"), (2, "http://b", None), (4, "http://c", ""), (5, "http://d", long_page), (None, "http://e", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, scratch, date="2020-01-01T00:00:00Z")
    found = warc.read_archives(spark, *files)
    kinds = {x.record_id: (x.record_type, x.refers_to) for x in found.collect()}
    name = lambda k: f"{warc.RECORD_ID}{k}"
    assert kinds == {
        name(1): ("response", None), name(2): ("response", None), name(5): ("response", None), name(""): ("response", None),
        name(3): ("revisit", name(1)), name(4): ("revisit", name(2)),
    }
    one = found.where(F.col("record_id") == name(5)).collect()
    assert [x.payload.decode() for x in one] == [long_page] and one[0].payload_bytes == len(long_page.encode())
    assert found.where("record_type in ('revisit')").count() == 2
    assert warc.read_archives(spark, *warc.write_archives(pages.where("false"), scratch, date="")).count() == 0


def test_archived_pages_against_a_plain_reading(spark, scratch):
    """Made-up pages: negative and null ids, equal and empty payloads, a clashing column."""
    html = ["a", "b", "a", None, "", "é", "a", "x" * 70_000]
    rows = [(k - 3, f"http://p/{k}", x, "clash") for k, x in enumerate(html)] + [(None, "http://none", "a", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").write.parquet(f"{scratch}/pages.parquet")
    found = {x.page_id: x for x in archived_pages(spark, scratch).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, _, text, _ in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        payload, row = (text or "").encode(), found[page_id]
        known = first.setdefault(payload, page_id) if page_id is not None else None
        refers_to = None if known == page_id else known
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), digest, refers_to)
        assert row.record_type == ("response" if refers_to is None else "revisit")


def test_compressed_archives(spark, tmp_path):
    """Each record is a gzip member of its own, as crawlers write them."""
    records = [warc.record(k, f"http://p/{k}", f"page {k}".encode() * 9_000, None, "") for k in range(5)]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = warc.read_archives(spark, str(tmp_path))
    assert found.count() == 5
    one = found.where(F.col("record_id") == f"{warc.RECORD_ID}3").collect()
    assert [x.payload for x in one] == [b"page 3" * 9_000]


def test_skipped_payloads_are_not_read(tmp_path):
    path = tmp_path / "x.warc"
    path.write_bytes(warc.record(1, "u", b"x" * 3_000_000, None, "") + warc.record(2, "u", b"y", None, ""))

    class Counted:
        def __init__(self):
            self.file, self.bytes = path.open("rb"), 0

        def seek(self, place):
            self.file.seek(place)

        def read(self, size):
            self.bytes += size
            return self.file.read(size)

    file = Counted()
    found = [*warc.parse(warc._Lines(file), lambda row: row["record_id"].endswith(":2"))]
    assert [x[-1] for x in found] == [b"y"] and file.bytes < 300_000


def test_preferences_share_the_common_turns(spark):
    """The turns are made up for the test."""
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "user", "Same"), (3, 0, "user", None), (4, 0, "user", "Only here")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Go away"), (2, 0, "user", "Same"), (3, 0, None, "x")]
    found = {x.conv_id: x for x in preferences.preference_examples(spark.createDataFrame(chosen, TURN), spark.createDataFrame(rejected, TURN)).collect()}
    parts = lambda side: [(x.text, x.trained) for x in side]
    assert found[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and found[1].shared_turns == 1
    assert parts(found[1].chosen) == [("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True)]
    assert parts(found[1].rejected) == [("<|im_start|>assistant\n", False), ("Go away<|im_end|>\n", True)]
    assert (found[2].shared_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert found[3].shared_turns == 0 and len(found[3].chosen) == len(found[3].rejected) == 2
    assert found[4].shared_turns == 0 and len(found[4].chosen) == 2 and found[4].rejected == []
    none = spark.createDataFrame([], TURN)
    assert preferences.preference_examples(none, none).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    """The turns are made up for the test."""
    chosen = spark.createDataFrame([(None, 0, "user", "Hi"), (None, 0, "user", "Hi"), (None, 1, "assistant", "Bye"), (1, 0, "user", "Yes")], TURN)
    rejected = spark.createDataFrame([(None, 0, "user", "Hi"), (1, 0, "user", "Yes")], TURN)
    found = preferences.preference_examples(chosen, rejected).collect()
    bodies = sorted((x.conv_id or 0, x.shared_turns, *("".join(y.text for y in side[1:]) for side in (x.chosen, x.rejected))) for x in found)
    hi, bye = "Hi<|im_end|>\n", "Bye<|im_end|>\n"
    assert bodies == [(0, 0, "", hi), (0, 0, bye, ""), (0, 0, hi, ""), (0, 0, hi, ""), (1, 1, "", "")]
