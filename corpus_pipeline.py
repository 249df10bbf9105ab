"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and returns a table, which is written and read again
as the next one's documents. All but the last return the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_insights.llm.packing import default_tokenizer, packed_pieces
from subscriber_insights.llm.quality import good_documents
from subscriber_insights.llm.repeats import without_repeats
from subscriber_insights.llm.shared import written
from subscriber_insights.llm.simhash import one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or the cutoffs of their language and source."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows the text."""
    left = without_repeats(docs).select("document.*")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of 1024 tokens, with their ids."""
    return packed_pieces(docs, default_tokenizer("byte_bpe_50k.json"), kept_words=100_000)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
