"""Shared text kernels: bounded blocks of documents, words and substring hashes as flat numpy arrays.

A block is one UTF-8 byte buffer with an offset per document. Null texts count
as empty. All functions work on whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsync.session import ship_package

# Texts are handled in blocks of about this many bytes, so that the arrays of a task stay small
# whatever the size of its partition. A longer text forms a block of its own.
BLOCK_BYTES = 2 << 20

# Rows per Arrow batch: few enough that a batch of very long texts still fits in memory.
BATCH_ROWS = 1000

# White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64, endpoint=False) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def map_blocks(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
               text: str = "text") -> DataFrame:
    """`function` applied to record batches of bounded text size, on the executors.

    `df` must hold just the columns the function reads, `text` among them.
    """
    return map_parts(df, lambda found: map(function, found), schema, text)


def map_parts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType,
              text: str = "text") -> DataFrame:
    """As `map_blocks`, for a function that takes all blocks of a partition one after the other."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(blocks(batches, text))

    return df.mapInArrow(run, schema)


def with_row(docs: DataFrame, key: str, text: str, beside: list[str] | None = None) -> DataFrame:
    """The columns `key` and `text`, and those named in `beside` as the struct `row`, where no name can clash."""
    rows = [F.struct(*beside).alias("row")] if beside else []
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *rows)


def output_schema(texts: DataFrame, columns: str) -> StructType:
    """The key, `columns`, and the struct `row` if `texts` has one."""
    return StructType([texts.schema["key"], *StructType.fromDDL(columns), *[field for field in texts.schema if field.name == "row"]])


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most `limit` bytes together, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and each text's start plus the end of the last."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses a text's border."""
    edges = np.zeros(len(inside) + 1, bool)
    edges[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each text's first word plus the number of words."""
    starts, ends = runs(~SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, BLOCK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


class SubstringHashes:
    """64-bit hashes of any substrings of a byte array, each found in constant time.

    A running sum of scaled byte values gives the polynomial hash of a
    substring as a difference, shifted back by the inverse power of its start,
    so equal substrings hash alike wherever they stand.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of `n` words that lies within one text.

    `first` holds the index of each text's first word, plus the number of words.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for k in range(n):
        # Each word is mixed in before the next is added, so that their order counts.
        value = mix(value + hashes[k:k + count])
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(document[:count] == document[n - 1:])
    return value[whole], whole


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive indexes in `first`; empty texts get 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
