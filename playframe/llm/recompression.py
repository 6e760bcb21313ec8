"""Removing repeated passages of words, found through names from recompression.

Each round gives every run of equal symbols, and then every pair of a left and
a right symbol, one name that is the same in all texts: a fingerprint of what
it spells, so no round has to exchange a dictionary.  Equal passages are thus
cut into equal symbols but for a few at their ends.  A boundary between two
symbols is stable for a window of words if all words that decided it lie in the
window.  The window's anchor is its stable boundary with the least fingerprint
(a plain word boundary where no other is stable), so equal windows have equal
anchors.  Shared anchors reveal passages that may repeat; fingerprints of the
whole windows then settle each one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import Fingerprints, Words, mix
from playframe.llm.repeats import Runs, Units, cut_texts, judged_runs, repeated_places, run_rows, run_starts
from playframe.session import work_path

WINDOW_WORDS = 20
ROUNDS = 1
_OUTSIDE = 1 << 20


class Symbols(NamedTuple):
    """Symbols in text order, the boundaries around them, and the words that each boundary depends on."""

    names: np.ndarray
    bounds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    edge: np.ndarray

    def merged(self, join: np.ndarray) -> Symbols:
        """The symbols after boundaries in `join` are gone; a new symbol's name spells its parts.

        Whether an inner boundary stays depends on the symbols at both sides,
        and so on all that the ends of those depend on.  The edge of a text
        depends on words outside it, as it would if the text went on.
        """
        bounds, edge = self.bounds, self.edge
        left, right = self.left.copy(), self.right.copy()
        left[1:-1] = np.minimum.reduce([self.left[:-2], self.left[1:-1], self.left[2:], bounds[:-2]])
        right[1:-1] = np.maximum.reduce([self.right[:-2], self.right[1:-1], self.right[2:], bounds[2:]])
        left[edge], right[edge] = bounds[edge] - _OUTSIDE, bounds[edge] + _OUTSIDE
        keep = np.ones(len(bounds), dtype=bool)
        keep[1:-1] = ~join
        at = np.flatnonzero(keep)
        parts = np.diff(at)
        nth = (np.arange(len(self.names)) - np.repeat(at[:-1], parts)).astype(np.uint64)
        spelled = np.add.reduceat(mix(self.names + nth * np.uint64(0x9E3779B97F4A7C15)), at[:-1])
        return Symbols(np.where(parts == 1, self.names[at[:-1]], spelled), bounds[at], left[at], right[at], edge[at])

    def next_round(self) -> Symbols:
        """Name runs of equal symbols, then pairs of a left and a right symbol; a symbol's name decides its side."""
        runs = self.merged((self.names[1:] == self.names[:-1]) & ~self.edge[1:-1])
        is_right = (mix(runs.names) >> np.uint64(63)).astype(bool)
        return runs.merged(~is_right[:-1] & is_right[1:] & ~runs.edge[1:-1])


class PassageWords(Units):
    """The words of a block of texts, with anchors from recompression."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int = WINDOW_WORDS, rounds: int = ROUNDS):
        self.words = Words(data, bounds)
        self.window, self.rounds = window, rounds
        self.first = self.words.first_word

    def _anchors(self, count: int) -> np.ndarray:
        """For each window, the word its anchor stands before, as a distance from the window's start."""
        codes, window = self.words.codes, self.window
        at = np.arange(len(codes) + 1)
        edge = np.zeros(len(at), dtype=bool)
        edge[self.first] = True
        symbols = Symbols(codes, at, at, at, edge)
        for _ in range(self.rounds):
            symbols = symbols.next_round()
        plain = mix(codes) | np.uint64(1 << 63)
        stable = plain.copy()
        before, after = (np.full(len(codes), window + 1, dtype=np.int32) for _ in range(2))
        inner = symbols.bounds[1:-1]
        # Ranked by the two words beside it: the symbols there may reach outside the window.
        stable[inner] = mix(codes[inner - 1] * np.uint64(3) + codes[inner]) >> np.uint64(1)
        before[inner] = np.minimum(inner - symbols.left[1:-1], window + 1)
        after[inner] = np.minimum(symbols.right[1:-1] - inner, window + 1)
        least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
        anchor = np.zeros(count, dtype=np.int64)
        for k in range(window):
            seen = slice(k, k + count)
            rank = np.where((before[seen] <= k) & (after[seen] <= window - k), stable[seen], plain[seen])
            better = rank < least
            least[better] = rank[better]
            anchor[better] = k
        return anchor

    def runs(self) -> Runs:
        """Runs of windows with one anchor on one side; the mark is the half window beside the anchor."""
        count, half = max(0, len(self.words) - self.window + 1), self.window // 2
        if not count:
            none = np.zeros(0, dtype=np.int64)
            return Runs(none.view(np.uint64), none.view(np.uint64), none, none, none)
        anchor = self._anchors(count)
        place = (np.arange(count) + anchor) * 2 + (anchor >= half)
        changes = np.ones(count, dtype=bool)
        changes[1:] = place[1:] != place[:-1]
        start, end, text = run_starts(changes, self.first, self.window)
        at, late = place[start] >> 1, place[start] & 1
        prints = Fingerprints(self.words.codes)
        mark = prints.of(at - late * half, at - late * half + half)
        return Runs(mark, prints.of(start, end - 1 + self.window), text, start - self.first[text], end - start)

    def fingerprints(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = self.words.codes
        other = mix(codes ^ np.uint64(0xA0761D6478BD642F))
        return tuple(Fingerprints(x).of(at, at + self.window) for x in (codes, other))

    def cut(self, removed: np.ndarray) -> pa.Array:
        """The words that stay, joined by single spaces."""
        words = self.words
        kept = np.flatnonzero(~removed)
        ends = words.end[kept].copy()
        more = words.text[kept[1:]] == words.text[kept[:-1]]
        gaps = ends[:-1][more]
        data = words.data.copy()
        data[gaps] = 32
        ends[:-1][more] += 1
        change = np.zeros(len(data) + 1, dtype=np.int8)
        change[words.start[kept]] += 1
        change[ends] -= 1
        stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        return _texts(data, words.bounds, stays)


class SpacedWords(PassageWords):
    """The same words, cut out of the text as it is written."""

    def cut(self, removed: np.ndarray) -> pa.Array:
        """The text without the removed stretches and one space after each; all else stays as it is."""
        words = self.words
        fresh = np.ones(len(words) + 1, dtype=bool)
        fresh[1:-1] = (words.text[1:] != words.text[:-1]) | (removed[1:] != removed[:-1])
        start, end = words.start[removed & fresh[:-1]], words.end[removed & fresh[1:]]
        limit = words.bounds[words.text[removed & fresh[1:]] + 1]
        end = end + ((end < limit) & (words.data[np.minimum(end, len(words.data) - 1)] == 32))
        change = np.zeros(len(words.data) + 1, dtype=np.int8)
        change[start] += 1
        change[end] -= 1
        return _texts(words.data, words.bounds, np.cumsum(change[:-1], dtype=np.int8) == 0)


def _texts(data: np.ndarray, bounds: np.ndarray, stays: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", joined: bool = True) -> DataFrame:
    """Remove each word covered by 20 consecutive words that also start earlier.

    Earlier is in a text with a smaller key (an integer), or before in the same
    text; repeats are judged on the input.  Returns each row of `docs` as the
    struct `row`, with `kept` (the remaining words joined by one space or, unless
    `joined`, the text as written but for the removed words), `units` (words), `removed` (words removed) and `stretches`.  A null text
    has no words.  Rows with a null key keep all words and count for no other
    row.  Rows that share a key are taken for one text: they don't repeat each
    other.
    """
    spark = docs.sparkSession
    table = work_path(spark, "passages")
    judged_runs(run_rows(docs, key, text, PassageWords)).write.parquet(table)
    places = repeated_places(docs, key, text, spark.read.parquet(table), PassageWords)
    return cut_texts(docs, key, text, places, PassageWords if joined else SpacedWords, "string")


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, words removed as repeated passages, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", F.col("units").alias("n_words"), F.col("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
