"""The operators over a table folder, with the parameters used in production.

Each function takes (spark, folder), where `folder` holds `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import byte_bpe, fill_in_middle, licenses, neighbours, packing, quality, repeats, simhash, token_files, toxicity, warc
from .manifest import folded, leaf_digest, manifest
from .packing import default_tokenizer
from .shared import small_batches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, with checksums in place of the ids."""
    pieces = packing.packed_pieces(_table(spark, folder, "documents"), default_tokenizer("byte_bpe_50k.json"))
    return pieces.drop("ids", "boundary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to seekable files and read them back."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_token_files(
        docs, token_files.token_file_folder(docs), default_tokenizer("word_bpe_49k.json"), end_id=2
    )
    return token_files.with_checksums(token_files.read_token_files(files))


def byte_coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.coded(_table(spark, folder, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document keeps after repeated passages are removed, as a digest."""
    found = repeats.without_repeats(_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("document.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the cutoffs of its language and source."""
    return quality.verdicts(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, notices and labels of every document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the records back."""
    pages = _table(spark, folder, "pages")
    files = warc.write_archives(pages, run_dir(spark, "web-archive"), date="1970-01-01T00:00:00Z")
    number = lambda name: F.regexp_extract(name, r"-?\d+$", 0).try_cast("long")
    return warc.read_archives(spark, *files).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def middle_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, as digests of the output and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document against the dataset's root, where a third were altered after the manifest was made.

    The altered copies have the letters A to Z in lower case; a proof must tell exactly those that differ.
    """
    docs = _table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("digest"),
        digest(F.when(altered, lower).otherwise(F.col("text"))).alias("found"),
    )
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    proven = manifest(leaves).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("found"), F.col("proof")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = labels.where(~held_out)
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    scored = toxicity.toxicity(docs, toxicity.train(docs.where(~held_out), known.where("toxic = 1"), prior))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
