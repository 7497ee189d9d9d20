"""Texts of Arrow batches as flat NumPy arrays: bytes, words and word hashes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These are single bytes in
UTF-8, so words are found on the bytes.  Word hashes are 64 bits, the same in
every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Powers of the hash base and of its inverse, extended as needed.
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def byte_bounded(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def rest_of(documents: DataFrame, text: str) -> Column:
    """All columns but the text as one struct named ``row``, so that no name can clash."""
    return F.struct(*[documents[c] for c in documents.columns if c != text]).alias("row")


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the offsets of its rows (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of each row's words among them.

    ``gaps`` tells for each of the 256 byte values whether it parts words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs from one row into the next
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for each ordered pair of names."""
    return mix(left * np.uint64(_BASE) + (right ^ (right >> np.uint64(32))) + np.uint64(0x632BE59BD9B4E019))


def span_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``first`` to ``end`` of a sequence of 64-bit values."""
    while len(_powers[0]) < len(values):
        n = len(_powers[0])
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, n, 1 << 64))])
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=sums[1:])
    return mix((sums[end] - sums[first]) * _powers[1][first])


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with ``lower``, A-Z count as a-z."""
    return span_hashes((_LOWER_CODE if lower else _BYTE_CODE)[data], first, end)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each element, from the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
