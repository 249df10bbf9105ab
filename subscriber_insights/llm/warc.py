"""Web archives: a writer of WARC files, and a Spark data source that reads them.

The reader gives every task whole files. It parses a record's headers first; a record that
the pushed-down filters rule out is skipped by its length, without reading its payload.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from .shared import file_system, written

RECORD_ID = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{x} string" for x in HEADERS) + ", payload_bytes long, payload binary"
PARTITION_BYTES = 64_000_000


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or, with `refers_to`, a revisit that keeps the HTTP headers and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(x if x.isprintable() and x != " " else "".join(f"%{b:02X}" for b in x.encode()) for x in url or "")
    lines = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        **({} if refers_to is None else {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> list[str]:
    """Write a record for each page (page_id, url, html) and return the files.

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload. A page
    without page_id, or that repeats the smallest one, is a response. Only digests are
    grouped, so a payload that many pages share is one row. Each attempt of a task writes a
    file of its own name, and only those of attempts that succeeded are returned: one path a
    task.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    shared = keyed.where(F.octet_length("html") >= min_bytes).groupBy("digest")
    first = written(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"), "first-pages")
    marked = keyed.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(F.octet_length("html") >= min_bytes, F.nullif("first", "page_id")).alias("refers_to")
    )

    def run(batches):
        path, sink = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc", None
        for batch in batches:
            for page in batch.to_pylist():
                if sink is None:
                    system, place = file_system(path)
                    system.create_dir(place.rpartition("/")[0])
                    sink = system.open_output_stream(place, compression=None)
                refers_to = page["refers_to"] if page["page_id"] is not None else None
                sink.write(record(page["page_id"], page["url"], page["html"].encode(), refers_to, date))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return [x.path for x in written(marked.mapInArrow(run, "path string"), "archive-files").collect()]


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def parse(source, wanted) -> Iterator[tuple]:
    """Records of an open file; `wanted` sees a record's headers and says whether to read on."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record was expected at {source.tell() - len(line)}")
        headers = _headers(source)
        row = {k: headers.get(v.lower()) for k, v in HEADERS.items()}
        row |= {k: row[k].strip("<>") for k in ("record_id", "refers_to") if row[k]}
        size = int(headers["content-length"])
        end = source.tell() + size + 4
        if wanted(row):
            http = _headers(source) if headers.get("content-type", "").startswith("application/http") else {}
            payload = source.read(end - 4 - source.tell())
            digest = row["payload_digest"]
            if row["record_type"] == "response" and digest and digest != f"sha1:{base32_sha1(payload)}":
                raise ValueError(f"the payload of {row['record_id']} fails its digest")
            length = int(http.get("content-length", len(payload)))
            yield *row.values(), length, None if row["record_type"] == "revisit" else payload
        source.seek(end)


def _headers(source) -> dict[str, str]:
    """Header lines up to an empty one; a line without a colon, as a status line is, is passed over."""
    found = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, colon, value = line.decode().partition(": ")
        if colon:
            found[name.lower()] = value
    return found


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.paths, self.filters = options.get("path", "").split(), []

    def pushFilters(self, filters):
        """Take equality and IN on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else {*f.value}))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, small ones together."""
        groups, size = [[]], 0
        for path in self.paths:
            system, place = file_system(path)
            info = system.get_file_info(place)
            folder = info.type == FileType.Directory
            for file in system.get_file_info(FileSelector(place)) if folder else [info]:
                if folder and not file.path.endswith((".warc", ".warc.gz")):
                    continue
                if groups[-1] and size + file.size > PARTITION_BYTES:
                    groups.append([])
                    size = 0
                groups[-1].append(path.removesuffix(place) + file.path)
                size += file.size
        return [Files(x) for x in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        wanted = lambda row: all(row[name] in values for name, values in self.filters)
        for path in partition.paths:
            system, place = file_system(path)
            with system.open_input_file(place) as file:
                records = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
                yield from parse(_Lines(records), wanted)


class _Lines:
    """Buffered lines over a random-access file; a skipped payload beyond the buffer is never read."""

    def __init__(self, file, size: int = 65536):
        self.file, self.size, self.buffer, self.start, self.at = file, size, b"", 0, 0

    def tell(self) -> int:
        return self.start + self.at

    def seek(self, place: int) -> None:
        if self.start <= place <= self.start + len(self.buffer):
            self.at = place - self.start
        else:
            self.start, self.at, self.buffer = place, 0, b""

    def _fill(self, least: int) -> None:
        self.start, self.buffer, self.at = self.tell(), self.buffer[self.at :], 0
        self.file.seek(self.start + len(self.buffer))
        self.buffer += self.file.read(max(least - len(self.buffer), self.size))

    def read(self, size: int) -> bytes:
        if len(self.buffer) - self.at < size:
            self._fill(size)
        found = self.buffer[self.at : self.at + size]
        self.at += size
        return found

    def readline(self) -> bytes:
        stop = self.buffer.find(b"\n", self.at)
        while stop < 0:
            before = len(self.buffer) - self.at
            self._fill(before + self.size)
            if len(self.buffer) == before:
                stop = before - 1
                break
            stop = self.buffer.find(b"\n", before)
        return self.read(stop + 1 - self.at)


class WarcSource(DataSource):
    """`spark.read.format("warc").load(path)`: .warc and .warc.gz files or folders of them, separated by white space.

    A compressed file must be decompressed up to its end, also where payloads are skipped.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Records of .warc and .warc.gz files or folders; filters on header columns are pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(" ".join(paths))
