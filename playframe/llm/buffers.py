"""Texts as byte buffers: words, fingerprints and sliding minima without a Python object for each word.

The helpers work on blocks of whole documents taken from an Arrow batch.
Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; no word reaches across two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 19

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; equal inputs stay equal, different ones stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, _UNBASE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


class Fingerprints:
    """64-bit fingerprints of any span of a sequence of codes, each in constant time from prefix sums."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of each span [start, end); equal spans of codes have equal fingerprints."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, length: int) -> np.ndarray:
        """Fingerprint of the span of `length` codes that starts at each position."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    if len(x) < width:
        return x[:0]
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return x if span == width else np.minimum(x[:len(x) - (width - span)], x[width - span:])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array and the offset of each text; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(filled) + 1 + filled.offset)[filled.offset:]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return bytes_, bounds


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about `limit` bytes each; a longer text is a block of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def text_ranges(column: pa.Array | pa.ChunkedArray,
                limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first text, end of the block, bytes, and offsets of the texts there."""
    data, bounds = text_buffer(column)
    for first, last in blocks(bounds, limit):
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]


class Words:
    """The words of a block of texts: byte spans, owning text and one fingerprint for each.

    `in_word` tells for each byte whether it belongs to a word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = _IN_WORD):
        self.data, self.bounds = data, bounds
        inside = in_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        first[edges] = inside[edges]
        after = np.ones(len(data) + 1, dtype=bool)
        after[:-1] = ~inside
        after[edges] = True
        closed = after[1:] & inside
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(closed) + 1
        self.first_word = np.searchsorted(self.start, bounds)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first_word))
        self._hash: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def codes(self) -> np.ndarray:
        """One fingerprint for each word."""
        if self._hash is None:
            self._hash = Fingerprints(BYTE_CODES[self.data]).of(self.start, self.end)
        return self._hash


def word_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Blocks of whole texts with their words: first text, end of the block, words."""
    for first, last, data, bounds in text_ranges(column, limit):
        yield first, last, Words(data, bounds)


def row_schema(docs: DataFrame, fields: str) -> StructType:
    """Schema of whole rows of `docs` as the struct `row`, followed by `fields`."""
    return StructType([StructField("row", docs.schema), *StructType.fromDDL(fields).fields])
