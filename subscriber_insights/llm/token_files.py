"""Token ids in seekable zstandard files.

A file holds one independent frame per document, then a skippable frame with the
documents' ids, then the seek table of the public seekable format: sizes and a checksum
for each frame. Any zstandard reader can decompress the whole file, and a reader that
wants some documents decompresses only their frames.
"""

import struct
import uuid
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .shared import file_system, text_slices, with_base, written
from .tokenizer import text_encoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(2**63)
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FILES = "part int, path string, documents long, tokens long, first_id long, last_id long"
READ = "doc_id long, start long, n_tokens long, ids binary"


class TokenFileWriter:
    """Writes documents one by one; `close` adds the index and the seek table."""

    def __init__(self, sink):
        self.sink, self.entries, self.doc_ids = sink, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.sink.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        index = np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        for magic, body in ((SKIPPABLE, index), (SEEK_TABLE, table)):
            self.sink.write(struct.pack("<II", magic, len(body)) + body)
        self.sink.close()


class TokenFileReader:
    """Random access to the documents of one file, which must offer seek, read and size."""

    def __init__(self, source):
        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        table = size - 9 - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, n * ENTRY.itemsize), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype="int64")])
        self.doc_ids = np.frombuffer(self._at(int(self.offsets[-1]) + 8, 8 * n), "<i8")

    def _at(self, place: int, size: int) -> bytes:
        self.source.seek(place)
        return self.source.read(size)

    def document(self, k: int) -> bytes:
        """Ids of the k-th document; raises ValueError if the frame is damaged."""
        packed, size, checksum = (int(x) for x in self.entries[k])
        ids = self.decompressor.decompress(self._at(int(self.offsets[k]), packed), max_output_size=size)
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} fails its checksum")
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents' ids in ascending order of `doc_id`; return the list of files.

    Reads `doc_id` and `text`. Ids end with `end_id`; a null text counts as empty. Rows with
    a null `doc_id` come first, and rows that share one are ordered by text. Each attempt of
    a task writes a file of its own name, and only files of attempts that succeeded are
    listed, so a lost executor leaves at most an unlisted file.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode, part, writer, tokens = text_encoder(tokenizer), TaskContext.get().partitionId(), None, 0
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        for some in text_slices(batches):
            if writer is None:
                system, place = file_system(path)
                system.create_dir(place.rpartition("/")[0])
                writer = TokenFileWriter(system.open_output_stream(place, compression=None))
            for doc_id, ids in zip(some.column(0).to_pylist(), encode([x or "" for x in some.column(1).to_pylist()])):
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            known = [x for x in writer.doc_ids if x != NO_ID]
            row = [part, path, len(writer.doc_ids), tokens, *((known[0], known[-1]) if known else (None, None))]
            kinds = [pa.int32(), pa.string(), *[pa.int64()] * 4]
            names = [x.split()[0] for x in FILES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(run, FILES), "token-files")


def read_token_files(files: DataFrame, wanted: Collection[int] | None = None) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids before it in all files), n_tokens, ids.

    With `wanted`, only the files whose range of ids holds one of these doc_ids are opened, and
    only the documents' own frames are read.
    """
    chosen = None if wanted is None else np.unique(np.array([*wanted], "i8"))

    def run(batches):
        for batch in batches:
            for file in batch.to_pylist():
                if chosen is not None and (
                    file["first_id"] is None or not ((chosen >= file["first_id"]) & (chosen <= file["last_id"])).any()
                ):
                    continue
                system, place = file_system(file["path"])
                with system.open_input_file(place) as source:
                    reader = TokenFileReader(source)
                    sizes = reader.entries["size"].astype("i8") // 4
                    starts = file["base"] + np.cumsum(sizes) - sizes
                    rows = np.arange(len(sizes)) if chosen is None else np.flatnonzero(np.isin(reader.doc_ids, chosen))
                    for some in np.split(rows, range(256, len(rows), 256)):
                        own = [None if x == NO_ID else int(x) for x in reader.doc_ids[some]]
                        ids = [reader.document(k) for k in some]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own, pa.int64()), pa.array(starts[some]), pa.array(sizes[some]), pa.array(ids, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    placed = with_base(files, "part", "tokens").select("path", "base", "first_id", "last_id")
    return placed.repartition(max(files.count(), 1)).mapInArrow(run, READ)


def token_file_folder(docs: DataFrame) -> str:
    """A fresh shared folder for token files."""
    return run_dir(docs.sparkSession, "token-ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by their unsigned crc32."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
