"""Vectorised scanning of text columns inside Arrow batches.

The texts of a batch lie behind each other in one byte array. Words, lines and
their 64-bit hashes are found for the whole array at once, so a task spends a few
nanoseconds per byte and no Python step per word. Work goes in slices of about
``SLICE_BYTES`` so that memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
U64 = np.uint64

# Bytes that separate words: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


def hand_over_texts(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of BATCH_ROWS.

    Spark's default of 10,000 rows makes buffers of tens of megabytes for whole texts, which
    cost more time than the work on them. A session with another setting keeps it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(BATCH_ROWS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


SYMBOL = mix(np.arange(1, 257, dtype=U64) * MULTIPLIER)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        for k, base in enumerate((int(MULTIPLIER), pow(int(MULTIPLIER), -1, 1 << 64))):
            table = np.full(size, base, U64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``symbols`` (one 64-bit value per position); equal spans hash alike."""
    power, inverse = _power_tables(len(symbols) + 1)
    running = np.zeros(len(symbols) + 1, U64)
    np.cumsum(symbols * power[: len(symbols)], out=running[1:])
    return mix((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(U64))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets); offsets has one more entry than
    rows. NULL counts as an empty text. A longer text forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that do not cross a text's edge."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, last = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    start[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(last) + 1


def row_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that each byte position belongs to."""
    return np.searchsorted(offsets, positions, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; A-Z count as a-z."""
    starts, ends = runs(~WHITE_SPACE[data], offsets)
    return starts, ends, hash_spans(SYMBOL[LOWER_CASE[data]], starts, ends)
