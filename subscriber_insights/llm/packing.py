"""Packing of documents into token sequences of one length by concatenating and cutting.

The documents are encoded once into a table that also holds each document's place within
its partition. Totals of the partitions give every partition's place in the whole stream,
and the stream is cut at fixed windows. No row is shuffled.
"""

import os

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import text_slices, with_base, written
from .tokenizer import text_encoder
from .word_cache import MOST_WORDS

ENCODED = "doc_id long, part int, place long, doc_tokens long, ids binary"


def _encode(tokenizer: str, end_id: int, kept_words: int | None):
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode, part, place = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        encode.most = MOST_WORDS if kept_words is None else 2 * kept_words
        for some in text_slices(batches):
            ids = [x + end for x in encode([x or "" for x in some.column(1).to_pylist()])]
            sizes = [len(x) // 4 for x in ids]
            places = [place]
            for n in sizes:
                places.append(places[-1] + n)
            place = places.pop()
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "place", "doc_tokens", "ids"],
            )
        if kept_words is not None:
            encode.trim(kept_words)

    return run


def packed_pieces(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, kept_words: int | None = None
) -> DataFrame:
    """Cut the stream of all documents' tokens into windows of `length` ids.

    Reads `doc_id` and `text`. A document's ids end with `end_id`; a null or empty text is
    that id alone, and repeated rows are packed each on their own. Returns one row per
    piece: doc_id, start (ids of the document before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (place in the sequence), ids (little-endian unsigned 32-bit), and
    boundary (whether the document goes on in another sequence). An empty table gives none.
    Workers remember the ids of words between tasks: all they have room for, or `kept_words`
    where other steps need the memory, and then about twice as many within a task.
    """
    encoded = docs.select("doc_id", "text").mapInArrow(_encode(tokenizer, end_id, kept_words), ENCODED)
    placed = with_base(written(encoded, "packing"), "part", "doc_tokens")
    placed = placed.withColumn("at", F.col("base") + F.col("place"))
    window = lambda x: F.floor(x / F.lit(length)).cast("long")
    first, last = window(F.col("at")), window(F.col("at") + F.col("doc_tokens") - 1)

    def piece(sequence_id):
        begin = F.greatest(sequence_id * length, F.col("at"))
        end = F.least((sequence_id + 1) * length, F.col("at") + F.col("doc_tokens"))
        start = begin - F.col("at")
        return F.struct(
            start.alias("start"),
            (end - begin).alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
            sequence_id.alias("sequence_id"),
            (begin - sequence_id * length).alias("offset"),
        )

    cut = placed.select(
        "doc_id", "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece))
    )
    return cut.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "ids", (F.col("length") < F.col("doc_tokens")).alias("boundary"),
    )


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """Put pieces together: sequence_id, n_tokens and ids, padded to `length`.

    A sequence whose length is a power of two stays as it is. Only the last one of a stream
    can be short. A group holds at most `length` ids, so none can outgrow its task.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    n = F.col("n_tokens")
    missing = F.when(n.bitwiseAND(n - 1) == 0, 0).otherwise(length - n)
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing.cast("int")))
    return joined.select("sequence_id", "n_tokens", F.concat(ids, padding).alias("ids"))


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
