"""Whole text columns as byte arrays, so that words are found and hashed with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from villus.functions.columns import quote

BLOCK_BYTES = 1 << 19  # keeps the arrays of a block small
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000  # texts are long, and each batch lies in memory several times
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 8 << 20
ASIDE = "__aside"
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word within the block
    end: np.ndarray  # byte behind its last one
    text: np.ndarray  # which text of the block it belongs to
    hash: np.ndarray  # 64-bit hash of its folded bytes


def small_batches(docs: DataFrame) -> DataFrame:
    """Have the session hand rows to Python in batches that suit long texts; its own limit stays if it is lower or in bytes."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))
    if conf.get(BATCH_SIZE, None) is None:
        conf.set(BATCH_SIZE, str(BYTES_PER_BATCH))
    return docs


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Lists of successive batches that hold at least `rows` rows together; the last may hold fewer."""
    part: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            part.append(batch)
        if sum(b.num_rows for b in part) >= rows:
            yield part
            part = []
    if part:
        yield part


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [first, last) of at most `limit` bytes (or one longer text), their bytes and starts."""
    data, starts = utf8(column)
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, last, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def ascii_lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def alphanumeric_table() -> np.ndarray:
    """Which bytes are ASCII letters, digits or part of a character beyond ASCII."""
    table = np.zeros(256, bool)
    for first, last in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[first:last] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i below size."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x)]), dtype=np.uint64) for x in (BASE, inverse))


def words(data: np.ndarray, starts: np.ndarray, letters: np.ndarray) -> Words:
    """Every maximal run of `letters` bytes in each text; A-Z hash like a-z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(starts, start, "right") - 1
    if not len(start):
        return Words(start, end, text, np.empty(0, np.uint64))
    size = 1 << max(19, int(len(data) - 1).bit_length())
    power, inverse = _powers(size)
    values = np.where(letters, BYTE_VALUES[ascii_lower_table()], np.uint64(0))[data]
    values *= power[: len(data)]
    return Words(start, end, text, mix(np.add.reduceat(values, start) * inverse[start]))


def prefix_hashes(data: np.ndarray, found: Words, length: int) -> np.ndarray:
    """A hash of the first `length` bytes of each word; 0 for words no longer than that."""
    long = np.flatnonzero(found.end - found.start > length)
    values, lower = np.zeros(len(long), np.uint64), ascii_lower_table()
    for i in range(length):
        values = values * BASE + BYTE_VALUES[lower[data[found.start[long] + i]]]
    hashes = np.zeros(len(found.start), np.uint64)
    hashes[long] = mix(values + np.uint64(length))
    return hashes


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns `used`, and all others in one struct, where their names can't clash with new ones."""
    others = [quote(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias(ASIDE)) if others else docs.select(*used)


def take_back(found: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The `columns` that docs had before set_aside, unchanged, then those `added`; these win where names clash."""
    aside = found.schema[ASIDE].dataType.names if ASIDE in found.columns else []
    kept = [c for c in columns if c not in added]
    return found.select(*(F.col(ASIDE).getField(c).alias(c) if c in aside else F.col(quote(c)) for c in kept), *added)


def map_texts(docs: DataFrame, function: Callable[[pa.Array], list[pa.Array]], added: str) -> DataFrame:
    """Add the columns that `function` makes from the column text, batch by batch.

    `added` declares them (DDL); columns of docs with these names are replaced.
    """
    new = StructType.fromDDL(added)
    kept = small_batches(docs).drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))
