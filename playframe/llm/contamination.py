"""Removing benchmark text from training documents.

Texts are compared as lower-case words of letters and digits.  Every ten
consecutive words of a benchmark item are a window; an item of fewer words is
one window.  The windows are sent to all tasks as a hash set, which scans each
document once: a fingerprint that is in the set is verified against the words
themselves, and every word inside a window that occurs is a hit.

The set that one scan holds has a fixed greatest size.  Where a benchmark has
more windows, they are dealt into several sets and the documents are scanned
once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playframe.llm.buffers import Fingerprints, Words, text_ranges
from playframe.session import work_path

WINDOW_WORDS = 10
WINDOWS_IN_SET = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
_LETTER_OR_DIGIT[48:58] = _LETTER_OR_DIGIT[97:123] = _LETTER_OR_DIGIT[128:] = True

SPANS = "n_words long, n_hit long, spans array<long>, items array<string>"


class PlainWords(Words):
    """Lower-case words of letters and digits; bytes beyond ASCII count as letters."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        super().__init__(_LOWER[data], bounds, _LETTER_OR_DIGIT)
        self.prints = Fingerprints(self.codes)
        self._joined: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and where each word begins there."""
        if self._joined is None:
            sizes = self.end - self.start
            begin = np.cumsum(sizes + 1) - sizes - 1
            out = np.full(int(sizes.sum()) + len(sizes), 32, dtype=np.uint8)
            nth = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[np.repeat(begin, sizes) + nth] = self.data[np.repeat(self.start, sizes) + nth]
            self._joined = out, np.append(begin, len(out))
        return self._joined

    def windows(self, length: int) -> np.ndarray:
        """First words of all stretches of `length` words that lie in one text."""
        start = np.arange(max(0, len(self) - length + 1))
        return start[self.text[start] == self.text[start + length - 1]]


def item_windows(items: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The distinct windows of each item: number of words, fingerprint, words (with a space after each), item as text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item")
            for first, _, data, bounds in text_ranges(batch.column("text")):
                words = PlainWords(data, bounds)
                counts = np.diff(words.first_word)
                for size in np.unique(np.minimum(counts, length)):
                    if size == 0:
                        continue
                    start = words.windows(size)
                    if size < length:
                        start = start[counts[words.text[start]] == size]
                    joined, begin = words.joined
                    plain = [joined[a:b].tobytes() for a, b in zip(begin[start], begin[start + size])]
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array(np.full(len(start), size, dtype=np.int32)),
                        "print": pa.array(words.prints.of(start, start + size).view(np.int64)),
                        "words": pa.array(plain, pa.binary()), "item": names.take(pa.array(words.text[start] + first))})

    return (items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(run, "size int, print long, words binary, item string").distinct())


class WindowSet:
    """Windows by fingerprint, with their words and the items that hold them."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("size", "ascending"), ("words", "ascending")])
        self._words = table.column("words").to_pylist()
        size, prints = table.column("size").to_numpy(), table.column("print").to_numpy().view(np.uint64)
        fresh = np.array([k == 0 or w != self._words[k - 1] for k, w in enumerate(self._words)], dtype=bool)
        first = np.flatnonzero(fresh)
        self._items, self._first = table.column("item").to_pylist(), np.append(first, len(table))
        self._words = [self._words[k] for k in first]
        self._sets = {}
        for length in np.unique(size):
            own = np.flatnonzero(size[first] == length)
            own = own[np.argsort(prints[first[own]], kind="stable")]
            sorted_ = prints[first[own]]
            bits = max(16, int(len(own)).bit_length() + 4)
            filled = np.zeros(1 << bits, dtype=bool)
            filled[sorted_ >> np.uint64(64 - bits)] = True
            alike = np.diff(np.flatnonzero(np.diff(sorted_, prepend=~sorted_[:1])), append=len(own)).max()
            self._sets[int(length)] = own, sorted_, filled, np.uint64(64 - bits), int(alike)

    def hits(self, words: PlainWords) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each length: first word of every verified occurrence, which window it is, and the length."""
        for length, (own, prints, filled, shift, alike) in self._sets.items():
            found = words.prints.grams(length)
            start = np.flatnonzero(filled[found >> shift])
            start = start[words.text[start] == words.text[start + length - 1]]
            place = np.searchsorted(prints, found[start])
            for _ in range(alike):
                inside = place < len(prints)
                start, place = start[inside], place[inside]
                equal = prints[place] == found[start]
                start, place = start[equal], place[equal]
                if len(start):
                    joined, begin = words.joined
                    same = np.array([joined[a:b].tobytes() == self._words[w] for a, b, w in
                                     zip(begin[start], begin[start + length], own[place])], dtype=bool)
                    yield start[same], own[place[same]], length
                place = place + 1

    def items(self, windows: np.ndarray) -> set[str]:
        """The named items that hold any of these windows."""
        found = set()
        for w in windows:
            found.update(self._items[self._first[w]:self._first[w + 1]])
        return found - {None}


def _scan(frame: DataFrame, text: str, kept: StructField, windows: WindowSet) -> DataFrame:
    """One scan of `frame`: column `row` or only its field `kept`, and SPANS joined with those of earlier scans."""
    spark = frame.sparkSession
    shared = spark.sparkContext.broadcast(windows)
    whole = kept.name == "row"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            earlier = "spans" in batch.schema.names
            for first, last, data, bounds in text_ranges(row.field(text)):
                words = PlainWords(data, bounds)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                items = [set() for _ in range(last - first)]
                for start, window, length in shared.value.hits(words):
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                    pairs = np.unique(np.stack([words.text[start], window]), axis=1)
                    cut = np.flatnonzero(np.diff(pairs[0], prepend=-1))
                    for t, own in zip(pairs[0][cut], np.split(pairs[1], cut[1:])):
                        items[t] |= shared.value.items(own)
                hit = np.cumsum(change[:-1]) > 0
                if earlier:
                    for t, spans in enumerate(batch.column("spans")[first:last].to_pylist()):
                        at = np.array(spans, dtype=np.int64) + (int(bounds[t]) << 32) + int(bounds[t])
                        for a, b in zip(np.searchsorted(words.start, at >> 32),
                                        np.searchsorted(words.start, at & 0xFFFFFFFF)):
                            hit[a:b] = True
                    for own, before in zip(items, batch.column("items")[first:last].to_pylist()):
                        own.update(before)
                opens, closes = hit.copy(), hit.copy()
                edge = words.text[1:] != words.text[:-1]
                opens[1:] &= ~hit[:-1] | edge
                closes[:-1] &= ~hit[1:] | edge
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                begin = bounds[words.text[opens]]
                spans = ((words.start[opens] - begin) << 32) + words.end[closes] - begin
                each = np.searchsorted(words.text[opens], np.arange(last - first + 1))
                part = row.slice(first, last - first)
                yield pa.RecordBatch.from_pydict({
                    kept.name: part if whole else part.field(kept.name),
                    "n_words": pa.array(np.diff(words.first_word)),
                    "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first_word])),
                    "spans": pa.ListArray.from_arrays(pa.array(each.astype(np.int32)), pa.array(spans)),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})

    return frame.mapInArrow(run, StructType([kept, *StructType.fromDDL(SPANS).fields]))


def _scanned(docs: DataFrame, items: DataFrame, text: str, key: str | None, item_key: str, item_text: str,
             length: int, most: int) -> DataFrame:
    """SPANS for each row of `docs`, beside its column `key` or, without one, the whole row as `row`."""
    spark = docs.sparkSession
    table = work_path(spark, "benchmark-windows")
    item_windows(items, item_key, item_text, length).write.parquet(table)
    windows = spark.read.parquet(table)
    sets = max(1, -(-windows.count() // most))
    frame = docs.select(F.struct("*" if key is None else F.col(key), *([] if key is None else [F.col(text)])).alias("row"))
    row = frame.schema["row"]
    for k in range(sets):
        part = WindowSet(windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(sets)) == k).toArrow())
        last = k == sets - 1
        frame = _scan(frame, text, row if key is None or not last else row.dataType[key], part)
        if not last:
            step = work_path(spark, "benchmark-hits")
            frame.write.parquet(step)
            frame = spark.read.parquet(step)
    return frame


def find_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                        item_key: str = "item_id", item_text: str = "text", length: int = WINDOW_WORDS,
                        most: int = WINDOWS_IN_SET) -> DataFrame:
    """Where each document holds text of a benchmark item.

    Columns: key, `n_words`, `n_hit` (words inside occurring windows), `spans`
    (unbroken stretches of such words, as first byte * 2**32 + end byte in
    UTF-8) and `items` (keys of the items that occur, as sorted text).  Null and
    empty texts have no words.  Rows with equal or null keys are judged one by
    one.  An item without a key marks words but is not listed; items that share
    a key are listed once.  An empty benchmark marks nothing.  Each scan holds at
    most about `most` windows.
    """
    return _scanned(docs, items, text, key, item_key, item_text, length, most)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                          item_text: str = "text", length: int = WINDOW_WORDS, whole_documents: bool = False,
                          most: int = WINDOWS_IN_SET) -> DataFrame:
    """`docs` without benchmark text: without the stretches that occur in items, or without all documents that have one.

    Columns stay as they are; what lies around a removed stretch stays as
    written.  Nulls, repeated rows and empty tables are treated as in
    `find_benchmark_text`.
    """
    found = _scanned(docs, items, text, None, item_key, item_text, length, most)
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, out = batch.column("row"), []
            for plain, spans in zip(row.field(text).to_pylist(), batch.column("spans").to_pylist()):
                if spans:
                    data, at = plain.encode(), 0
                    parts = []
                    for span in spans:
                        parts.append(data[at:span >> 32])
                        at = span & 0xFFFFFFFF
                    plain = b"".join([*parts, data[at:]]).decode()
                out.append(plain)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out, pa.string()) if name == text else row.field(name) for name in names], names=names)

    return found.select("row", "spans").mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words stand in text of the benchmark, and a digest of the items found."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
