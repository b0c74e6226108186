"""Words of raw text, and one-pass column computation over whole texts in Arrow batches.

Texts are handled as UTF-8 bytes. A null text counts as an empty one everywhere.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
# Everything in ASCII that is neither a letter nor a digit becomes a space.
_KEPT = string.ascii_letters.encode() + string.digits.encode()
_MARKS = bytes(c for c in range(128) if c not in _KEPT)
LOWER_CASE_LETTERS = bytes.maketrans(_UPPER + _MARKS, _LOWER + b" " * len(_MARKS))


def space_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of anything but ASCII white space."""
    return text.translate(LOWER_CASE).split()


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(LOWER_CASE_LETTERS).split()


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column, empty for nulls."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices_by_bytes(texts: list[bytes], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` bytes each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def block_ranges(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of a text column holding about ``limit`` bytes each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start = size = 0
    for i, more in enumerate(sizes, 1):
        size += more
        if size >= limit or i == len(sizes):
            yield start, i
            start, size = i, 0


def text_blocks(column: pa.Array, limit: int) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column, about ``limit`` bytes at a time, each block with its first row's place."""
    for start, end in block_ranges(column, limit):
        yield start, texts_of(column.slice(start, end - start))


def add_text_columns(df: DataFrame, text_col: str, fields: list[StructField],
                     start: Callable[[], Callable[[list[bytes], pa.RecordBatch], list]]) -> DataFrame:
    """``df`` with ``fields`` computed from the whole texts of ``text_col`` in one pass.

    ``start`` runs once in each task and returns the function that turns a batch's texts
    (and the batch itself) into one array or list per field. Existing columns whose names
    equal a new one, in any case, are replaced. No rows move between partitions.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    # The text travels in a column of its own, so that a replaced or renamed one does no harm.
    source = df.select(*[F.col(f"`{n}`") for n in names], *([F.col(f"`{text_col}`")] if text_col not in names else []))
    carried = source.columns
    # Numbers stand for names on the way, because mapInArrow takes a name with a dot for a field.
    numbered = [StructField(f"_{i}", f.dataType, f.nullable) for i, f in enumerate(kept + fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                batch = batch.rename_columns(carried)
                columns = work(texts_of(batch.column(text_col)), batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n) for n in names] + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    [f.name for f in numbered])

    return source.toDF(*[f"_{i}" for i in range(len(carried))]).mapInArrow(run, StructType(numbered)).toDF(
        *names, *[f.name for f in fields])
