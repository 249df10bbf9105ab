"""Text operators against plain versions written for the tests, over small tables with odd rows."""

import hashlib
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from subscriber_insights.llm import byte_bpe, licenses, packing, quality, repeats, simhash, token_files
from subscriber_insights.llm.shared import text_slices
from subscriber_insights.llm.table_queries import documents_without_repeats, stored_tokens
from subscriber_insights.llm.tokenizer import text_encoder
from subscriber_insights.llm.word_cache import WordCache

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{k}" for k in range(40))
#: Made-up texts: copies, a shared passage, odd spaces, other scripts, and a long text.
TEXTS = [
    PASSAGE + " one ending here.",
    "Another start, then " + PASSAGE.replace(" ", "\n", 3) + "  and more",
    None,
    "",
    "short",
    "short",
    " a  b\t\tc \n\n d\r\n",
    "don't stop <|endoftext|> at 3.14, ok?  日本語 é x",
    "a " * 500,
    "a " * 500 + "b",
    "x" * 3000,
    "Released under the MIT License.",
    PASSAGE[::-1] + "\n\nLicensed under the Apache License, Version 2.0\n",
    " ".join(f"v{k % 700}" for k in range(20_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "en", "s", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(i: int) -> list[str]:
    return WORD.findall(TEXTS[i] or "")


def rows(df) -> dict:
    return {x["doc_id"]: x.asDict() for x in df.collect()}


def tokenizer_ids(name: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_packing_is_gapless_and_holds_every_id(docs, empty):
    tokenizer = packing.default_tokenizer("byte_bpe_50k.json")
    expected = [np.array([*x, 0], "<u4") for x in tokenizer_ids("byte_bpe_50k.json")]
    pieces = packing.packed_pieces(docs, tokenizer, length=64)
    found = sorted(pieces.collect(), key=lambda x: (x.sequence_id, x.offset))
    place = 0
    for x in found:
        assert (x.sequence_id, x.offset) == divmod(place, 64)
        part = expected[x.doc_id][x.start : x.start + x.length].tobytes()
        assert (x.ids, x.ids_crc32, x.doc_tokens) == (part, zlib.crc32(part), len(expected[x.doc_id]))
        place += x.length
    assert place == sum(map(len, expected)) + len(expected[0]) + len(expected[1])
    whole = sorted(packing.sequences(pieces, length=64).collect())
    last = whole[-1].n_tokens
    assert [len(x.ids) // 4 for x in whole] == [64] * (len(whole) - 1) + [last if last & (last - 1) == 0 else 64]
    assert packing.packed_pieces(empty, tokenizer).count() == 0


def test_token_files_give_back_every_document(spark, docs, empty, scratch):
    tokenizer = packing.default_tokenizer("word_bpe_49k.json")
    files = token_files.write_token_files(docs, scratch, tokenizer, end_id=2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda x: x.start)
    ids, start = tokenizer_ids("word_bpe_49k.json"), 0
    assert [x.doc_id for x in found] == sorted([*range(len(TEXTS)), 0, 1])
    for x in found:
        assert (x.start, x.ids) == (start, np.array([*ids[x.doc_id], 2], "<u4").tobytes())
        start += x.n_tokens
    some = token_files.read_token_files(files, wanted=[7, 1, 99]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(x) for x in found if x.doc_id in (1, 7))
    none = token_files.write_token_files(empty, scratch, tokenizer, end_id=2)
    assert token_files.read_token_files(none).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_before_marks_get_the_ids_of_the_library(name):
    """Some letters end in a combining mark once a tokenizer has normalised them."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer(name))
    tokenizer.encode_special_tokens = True
    letters = [x for x in map(chr, range(0x2000)) if x.isalpha()] + ["\ufb2a", "\U0001d400"]
    texts = [f"a DAK{x}{mark} b" for x in letters for mark in (",", ".", "###", ".'%", "|>")] + ["a <|endoftext|> b", "<|startoftext|>, <|endoftext|"]
    found = text_encoder(packing.default_tokenizer(name))(texts)
    wanted = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x for x, ids, y in zip(texts, found, wanted) if ids != np.array(y.ids, "<u4").tobytes()] == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_new_words_are_encoded_in_few_calls(name, monkeypatch):
    """Made-up words, among them ones whose bytes change when a tokenizer normalises them."""
    import tokenizers

    path = packing.default_tokenizer(name)
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    odd = ["e\u0301te\u0301", "\u0130x", "\U0001f600###", "\u200bz", "a\u2003b", "\x1cq", "<|endoftext|>x", "it's", "\ufb2a."]
    text = "start " + " ".join(f"{x}{k}w\n{x}v{k}" for k in range(300) for x in odd)
    given = []

    class Counted:
        def __init__(self, inner):
            object.__setattr__(self, "inner", inner)

        def __getattr__(self, key):
            return getattr(self.inner, key)

        def __setattr__(self, key, value):
            setattr(self.inner, key, value)

        def encode_batch_fast(self, texts, **options):
            given.append(sum(x.count("<|endoftext|>") for x in texts))
            return self.inner.encode_batch_fast(texts, **options)

    class Source:
        from_file = staticmethod(lambda path: Counted(library))

    monkeypatch.setattr(tokenizers, "Tokenizer", Source)
    found = text_encoder.__wrapped__(path)([text])[0]
    assert found == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    plain = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(600))
    given.clear()
    assert text_encoder.__wrapped__(path)([plain])[0] == np.array(library.encode(plain, add_special_tokens=False).ids, "<u4").tobytes()
    assert len(given) <= 2 and sum(given) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_of_any_kind_gets_the_ids_of_the_library(name):
    """Made-up texts of letters, marks and white space in random order."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer(name))
    tokenizer.encode_special_tokens = True
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab\u00e9\u6f22,.'7\0 \n\t\r\x1c\x85\u2003", [9, 9, 3, 3, 3, 3, 1, 1, 1, 20, 4, *[k % 2] * 5], k=20)) for k in range(3000)]
    wanted = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert text_encoder(packing.default_tokenizer(name))(texts) == wanted


def test_a_repeated_word_is_looked_up_once_for_many_texts():
    class Counted(dict):
        asked = 0

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    words = WordCache(lambda texts: [x.encode() for x in texts])
    words.places = Counted()
    assert words(["a" + " b c" * 500] * 20) == [b"a" + b" b c" * 500] * 20
    assert 0 < words.places.asked <= 4


def test_packing_bounds_the_words_it_remembers_within_a_task(monkeypatch):
    """Made-up words, all different."""
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    tokenizer = packing.default_tokenizer("byte_bpe_50k.json")
    texts = [" ".join(f"w{k}x{i}" for i in range(101)) for k in range(40)]
    batches = (pa.RecordBatch.from_pydict({"doc_id": [k], "text": [x]}) for k, x in enumerate(texts))
    known = text_encoder(tokenizer)
    known.trim(0)
    held = [len(known.places) for _ in packing._encode(tokenizer, 0, 200)(batches)]
    assert len(held) == 40 and max(held) <= 500 and len(known.places) <= 200


def test_text_slices_are_bounded_by_their_texts():
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(7)], "text": ["ab", None, "cd", "e" * 50, "", "fghi", "j"]})
    assert [x.column(0).to_pylist() for x in text_slices([batch, batch[:0]], 4)] == [[0, 1, 2], [3], [4, 5], [6]]


def test_stored_tokens_report_checksums_of_all_ids(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids = tokenizer_ids("word_bpe_49k.json")
    for x in stored_tokens(spark, scratch).collect():
        assert x.ids_crc32 == zlib.crc32(np.array([*ids[x.doc_id], 2], "<u4").tobytes())
        assert x.n_tokens == len(ids[x.doc_id]) + 1


def test_damaged_frame_is_noticed(tmp_path):
    system, place = token_files.file_system(str(tmp_path / "x.bin"))
    writer = token_files.TokenFileWriter(system.open_output_stream(place))
    for k in range(3):
        writer.add(k, bytes([k]) * 40)
    writer.close()
    reader = token_files.TokenFileReader(system.open_input_file(place))
    assert reader.document(1) == b"\1" * 40
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][1] += 1
    with pytest.raises(ValueError, match="checksum"):
        reader.document(1)


def test_byte_bpe_matches_its_library_and_round_trips(docs, empty):
    import tiktoken

    path = packing.default_tokenizer("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=byte_bpe.load(path).ranks, special_tokens={})
    found = rows(byte_bpe.coded(docs, path))
    for i, text in enumerate(TEXTS):
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.coded(empty, path).count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = [str(k).encode() for k in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == [*range(3000)]
    assert [table.find(x) for x in keys] == [*range(3000)]
    assert table.find(b"stranger") == -1 and byte_bpe.PerfectHash([]).find(b"x") == -1


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 3000])
def test_repeats_match_a_plain_search(docs, empty, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    first = {}
    for i in range(len(TEXTS)):
        for run in zip(*(words(i)[k:] for k in range(13))):
            first.setdefault(run, i)
    found = {x.document.doc_id: x for x in repeats.without_repeats(docs).collect()}
    assert sum(x.n_removed for x in found.values()) > 400
    for i in range(len(TEXTS)):
        runs = zip(*(words(i)[k:] for k in range(13)))
        gone = {j for k, run in enumerate(runs) if first[run] < i for j in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(words(i)), len(gone))
        assert WORD.findall(found[i].document.text or "") == [w for k, w in enumerate(words(i)) if k not in gone]
        assert gone or found[i].document.text == TEXTS[i]
    assert repeats.without_repeats(empty).count() == 0


def plain_fingerprint(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + 3]), 42) for k in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups(docs, empty):
    found = rows(simhash.near_duplicates(docs))
    assert [int(found[i]["fingerprint"], 16) for i in range(len(TEXTS))] == [*map(plain_fingerprint, TEXTS)]
    assert found[5]["component_id"] == 4 and found[3]["component_id"] == 2
    assert {x.doc_id for x in simhash.one_per_group(docs).collect()} == {i for i, x in found.items() if x["component_id"] == i}
    assert simhash.near_duplicates(empty).count() == 0


def test_close_values_of_a_large_group_form_one_component(spark):
    """A chain of values one or two bits apart, and values that share keys but are far away."""
    random = np.random.default_rng(1)
    value, chain = int(random.integers(2**62)), []
    for k in range(1500):
        chain.append(value)
        value ^= 1 << int(random.integers(63)) | 1 << int(random.integers(63))
    values = {x: k for k, x in reversed([*enumerate(chain)])}
    far = [chain[0] ^ (0x1F << 16), chain[0] ^ 0x7]
    known = np.array([*values, *(x for x in far if x not in values)], "u8")
    df = spark.createDataFrame([(int(x), k) for k, x in enumerate(known)], "fingerprint long, doc_id long")
    root = {k: k for k in range(len(known))} | {x.node: x.root for x in simhash.close_groups(df).collect()}
    near = np.bitwise_count(known[:, None] ^ known) <= 2
    label = np.arange(len(known))
    while (least := np.where(near, label, len(known)).min(1)).tolist() != label.tolist():
        label = least
    assert [root[k] for k in range(len(known))] == label.tolist()


def test_quality_counts_and_adaptive_cutoffs(spark, docs, empty):
    found = rows(quality.verdicts(docs))
    for i, text in enumerate(TEXTS):
        found_words = words(i)
        runs = [*zip(*(found_words[k:] for k in range(5)))]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert found[i]["n_repeat_words"] == len(repeated) and found[i]["n_words"] == len(found_words)
        assert found[i]["n_dup_lines"] == len(lines) - len({*lines})
        assert found[i]["word_chars"] == sum(map(len, found_words))
        assert found[i]["base_failed"] == (len(found_words) < 10 or 100 * len(repeated) > 20 * len(found_words))
    assert quality.verdicts(empty).count() == 0

    plain = lambda k: " ".join(f"w{k}x{j}" for j in range(50))
    made_up = [(k, plain(k), "en", "prose", "") for k in range(40)] + [(99, plain(99).replace("w", "#"), "en", "prose", "")]
    made_up += [(100 + k, plain(k).replace("w", "#"), "en", "code", "") for k in range(40)]
    table = spark.createDataFrame(made_up, SCHEMA)
    assert {x.doc_id for x in quality.good_documents(table).collect()} == {*range(40), *range(100, 140)}
    assert quality.good_documents(table).columns == table.columns


def test_junk_does_not_set_its_own_cutoff(spark):
    """The texts are made up for the test: `#` stands for junk in some sources and is usual in one."""
    plain = lambda k: " ".join(f"w{k}x{j}" for j in range(50))
    symbols = lambda k, many=1: plain(k).replace("w", "#" * many)
    good = [(k, plain(k), "en", f"site{k % 3}", "") for k in range(1000, 1600)]
    good += [(300 + k, plain(k), "en", "mixed", "") for k in range(40)]
    good += [(400 + k, symbols(k), "en", "code", "") for k in range(40)]
    good += [(500, "\n".join(f"{k}" * 60 for k in range(10, 25)), "th", "unspaced", "")]
    junk = [(600, symbols(1), "en", "single", ""), (601, symbols(2), "xx", "single", ""), (602, symbols(3), None, None, "")]
    junk += [(700 + k, symbols(k), "en", "mixed", "") for k in range(40)]
    junk += [(800 + k, symbols(k, 3), "en", "dump", "") for k in range(40)]
    found = quality.good_documents(spark.createDataFrame(good + junk, SCHEMA))
    assert {x.doc_id for x in found.collect()} == {x[0] for x in good}


def test_licenses_match_a_plain_scan(docs, empty):
    found = rows(licenses.license_scan(docs))
    templates = {label: {*licenses.words_of(x.encode())} for label, x in licenses.TEMPLATES.items()}
    for i, text in enumerate(TEXTS):
        held = {}
        for block in (text or "").encode().replace(b"\r\n", b"\n").split(b"\n\n"):
            for label, template in templates.items():
                share = len(template & {*licenses.words_of(block)}) / len(template)
                if share >= licenses.THRESHOLD:
                    held[label] = max(share, held.get(label, 0))
        assert {*found[i]["labels"].split(",")} - {*found[i]["base_labels"].split(",")} - {""} == held.keys()
        assert found[i]["score"] == max(held.values(), default=0)
    assert found[11]["labels"] == "mit,mit-notice" and (found[11]["first_word"], found[11]["n_base"]) == (3, 1)
    assert found[12]["labels"] == "apache,apache-2.0"
    assert licenses.license_scan(empty).count() == 0


def test_long_texts_of_phrases_are_counted_in_one_pass():
    words = [b"mit", b"license"] * 200_000
    start = time.process_time()
    places = licenses.phrase_places(words)
    assert [x for x, _ in places[:3]] == [0, 2, 4] and len(places) == 200_000
    assert time.process_time() - start < 5


def test_repeat_search_holds_few_long_texts_at_once():
    texts = ["word " * n for n in (100_000, 1, 150_000, 150_000, 900_000, 1, 1)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(9)], "text_hash": [*range(9)], "text": texts})
    parts = [x.column(2).to_pylist() for x in repeats._bounded([batch])]
    assert sum(parts, []) == texts
    assert len(parts) > 2
    for part in parts:
        sizes = [len(x or "") for x in part]
        assert sum(sizes) - max(sizes) <= repeats.BATCH_BYTES


def test_digest_of_what_is_left_after_repeats(spark, docs, scratch):
    docs.dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    found = rows(documents_without_repeats(spark, scratch))
    seen = set()
    for i in range(len(TEXTS)):
        own = [tuple(words(i)[k : k + 13]) for k in range(len(words(i)) - 12)]
        gone = {k + j for k, x in enumerate(own) if x in seen for j in range(13)}
        left = [x for k, x in enumerate(words(i)) if k not in gone]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words(i)), len(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(" ".join(left).encode()).hexdigest()
        seen.update(own)


def test_a_shard_of_windows_takes_a_small_multiple_of_its_size():
    random, owners = np.random.default_rng(1), np.zeros(1, repeats.OWNERS)
    letters = []
    for doc_id in range(20):
        owners["doc_id"] = doc_id
        keys = random.integers(0, 2**32, 50_000, "u4")
        keys[0] = 7
        letters.append({"shard": 1, "owners": owners.tobytes(), "keys": keys.tobytes(), "places": (np.arange(50_000, dtype="u4") | repeats.FLAG).tobytes()})
    kinds = pa.schema([("shard", pa.int64()), *((x, pa.binary()) for x in ("owners", "keys", "places"))])
    table = pa.Table.from_pylist(letters, kinds)
    tracemalloc.start()
    found = repeats._meet(repeats.Anchors(13), 1)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hits = np.frombuffer(found["hits"][0].as_py(), repeats.HIT)
    assert {x["doc_id"] for x in hits if x["place"] == 0} == set(range(20))
    assert peak < 5 * table.nbytes
