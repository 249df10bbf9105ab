"""Fill-in-the-middle examples: a text is cut in three and the middle part moves to the end.

The places where a text may be cut are kept as a set of byte offsets, and both cuts are
found by their number in that set. What becomes of a document depends on its id alone, so
a repeated run or a lost executor changes nothing.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boundaries import BoundarySet
from .shared import slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
KINDS = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())


def cut_places(text: bytes, unit: re.Pattern | None = None) -> BoundarySet:
    """Where `text` (UTF-8) may be cut: its start and the end of each unit.

    Units are the matches of `unit`, from left to right, or else the code points. What no
    match covers belongs to the unit after it, or to the last one at the end of the text.
    """
    if unit is None:
        if text.isascii():
            return BoundarySet.all_up_to(len(text))
        starts = np.flatnonzero((np.frombuffer(text, "u1") & 0xC0) != 0x80)
        return BoundarySet(np.append(starts, len(text)))
    string = text.decode()
    ends = [x.end() for x in unit.finditer(string) if x.end() > x.start()]
    if ends:
        ends[-1] = len(string)
    places = np.array([0, *ends])
    if not text.isascii():
        starts = np.flatnonzero((np.frombuffer(text, "u1") & 0xC0) != 0x80)
        places = np.append(starts, len(text))[places]
    return BoundarySet(places)


def draws(doc_id: int | None, epoch: int) -> list[int]:
    """Four numbers below 2^32 that stand for chance: the same for each run over an epoch."""
    digest = hashlib.sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame, share: int = 90, suffix_first: int = 20, epoch: int = 1, unit: str | None = None
) -> DataFrame:
    """Turn `share` per cent of the documents into fill-in-the-middle examples.

    Reads `doc_id` and `text`. Of the examples, `suffix_first` per cent put the suffix before
    the prefix (form `spm`), the others after it (`psm`); all other documents stay as they
    are (`plain`), and so do empty texts and those that hold one of the marks. A null text
    counts as empty, a null doc_id as an id of its own, and repeated rows come out alike.
    `unit` is a pattern of what is never cut apart, such as a word or a line; by default each
    code point stands alone. Another `epoch` cuts the documents elsewhere.

    Returns doc_id, n (units), form, the code points of prefix and middle, and the output.
    """
    pattern = re.compile(unit) if unit else None
    marks = [x.encode() for x in MARKS]
    before, after, last = marks

    def example(doc_id: int | None, text: bytes) -> tuple:
        places = cut_places(text, pattern)
        n, (one, two, kept, order) = places.count - 1, draws(doc_id, epoch)
        if not text or kept % 100 >= share or any(x in text for x in marks):
            return n, "plain", None, None, text
        a, b = (places.select(k) for k in sorted((one % (n + 1), two % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        sizes = len(prefix.decode()), len(middle.decode())
        if order % 100 < suffix_first:
            return n, "spm", *sizes, b"".join((after, suffix, before, prefix, last, middle))
        return n, "psm", *sizes, b"".join((before, prefix, after, suffix, last, middle))

    def run(batches):
        names = [x.split()[0] for x in RESULT.split(", ")]
        for some in slices(batches):
            texts = some.column(1).cast(pa.binary()).to_pylist()
            rows = zip(*(example(i, x or b"") for i, x in zip(some.column(0).to_pylist(), texts)))
            *columns, output = map(pa.array, rows, KINDS)
            yield pa.RecordBatch.from_arrays([some.column(0), *columns, output.cast(pa.string())], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = lambda text, mark, side: F.substring_index(text, mark, side)
    middle = part(output, MIDDLE, -1)
    others = part(output, MIDDLE, 1)
    psm = F.concat(part(part(others, PREFIX, -1), SUFFIX, 1), middle, part(others, SUFFIX, -1))
    spm = F.concat(part(others, PREFIX, -1), middle, part(part(others, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
