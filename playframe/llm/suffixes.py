"""Removing repeated byte strings with a distributed, sparse suffix array.

Of the suffixes of each text only those at anchors are sorted: every window of
100 bytes has one anchor, chosen by its content alone, so equal windows have
anchors at equal places, and a repeat always shows as two sorted neighbours.

Splitters sampled from the corpus deal the suffixes into ranges of their
leading bytes.  Each range sorts its suffixes by multikey quicksort, one column
of the key at a time and only where the columns before it tie.  A frequent
suffix may fill several ranges; its first copies there are compared across the
boundaries afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import BYTE_CODES, Fingerprints, mix, sliding_min
from playframe.llm.repeats import (RUN_FIELDS, Runs, Units, cut_texts, judged_runs, place_of_run, repeated_places,
                                   run_rows, run_starts)
from playframe.session import work_path

WINDOW_BYTES = 100
SAMPLE = 0.01
_HIGH = np.uint64(0xFFFFFFFF00000000)


class TextBytes(Units):
    """The bytes of a block of texts."""

    window = WINDOW_BYTES

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.first = data, bounds

    def runs(self) -> Runs:
        """Runs of windows with one anchor; the mark is the anchor's three leading bytes, then a fingerprint."""
        half = self.window // 2
        prints = Fingerprints(BYTE_CODES[self.data])
        grams = prints.grams(half)
        # The least gram is the anchor; on a tie, the first.
        ranked = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
        anchor = sliding_min(ranked, self.window - half + 1)
        changes = np.ones(len(anchor), dtype=bool)
        changes[1:] = anchor[1:] != anchor[:-1]
        start, end, text = run_starts(changes, self.first, self.window)
        at = (anchor[start] & ~_HIGH).astype(np.int64)
        lead = sum(self.data[at + k].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(3))
        mark = lead | (mix(grams[at]) >> np.uint64(24))
        return Runs(mark, prints.of(start, end - 1 + self.window), text, start - self.first[text], end - start)

    def fingerprints(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = BYTE_CODES[self.data]
        return tuple(Fingerprints(x).of(at, at + self.window) for x in (codes, mix(codes)))

    def cut(self, removed: np.ndarray) -> pa.Array:
        """The bytes that stay; they may begin or end inside a character."""
        offsets = np.concatenate([[0], np.cumsum(~removed)])[self.first].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(self.data[~removed])])


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several columns; each column is looked at only for rows that tie on those before it."""
    order = np.argsort(columns[0], kind="quicksort")
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for known, column in zip(columns, columns[1:]):
        sorted_ = known[order]
        new[1:] |= sorted_[1:] != sorted_[:-1]
        tied = ~new
        tied[:-1] |= ~new[1:]
        where = np.flatnonzero(tied)
        if not len(where):
            break
        rows, group = order[where], np.cumsum(new)[where]
        order[where] = rows[np.lexsort((column[rows], group))]
    return order


def splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Marks that cut sampled suffixes into ranges of equal size; a frequent mark can appear several times."""
    cuts = [k / ranges for k in range(1, ranges)]
    found = rows.where("size > 0").agg(F.percentile_approx("mark", cuts, 100 * ranges).alias("cuts")).first()["cuts"]
    return np.array(found or [0] * len(cuts), dtype=np.int64)


def _dealt(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """`rows` with `range`; a mark that is several splitters goes to all the ranges between them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, doc = batch.column("mark").to_numpy(), batch.column("doc").to_numpy()
            low, high = np.searchsorted(cuts, mark, side="left"), np.searchsorted(cuts, mark, side="right")
            to = low + (mix(doc.view(np.uint64)) % np.maximum(high - low, 1).astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to.astype(np.int32))],
                                             names=[*batch.schema.names, "range"])

    return rows.mapInArrow(run, f"{RUN_FIELDS}, range int")


def _sorted_ranges(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Of each range, the suffixes that matter: repeats, those beside others alike, and `across` boundaries."""
    values, times = np.unique(cuts, return_counts=True)
    frequent = values[times > 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        mark, span, doc, start, size = (table.column(k).to_numpy() for k in ("mark", "span", "doc", "start", "size"))
        order = multikey_order([mark, span, doc, start])
        mark, span, doc, start, size = (x[order] for x in (mark, span, doc, start, size))
        other = np.ones(len(mark), dtype=bool)
        other[1:] = mark[1:] != mark[:-1]
        lead = other.copy()
        lead[1:] |= span[1:] != span[:-1]
        first = np.flatnonzero(lead)[np.cumsum(lead) - 1]
        repeat = (doc != doc[first]) | (start != start[first]) | (size < 0)
        group = np.cumsum(other) - 1
        shared = np.bincount(group, weights=lead)[group] > 1
        across = np.isin(mark, frequent) & ~repeat
        keep = repeat | shared | across
        yield pa.RecordBatch.from_pydict({
            "mark": pa.array(mark[keep]), "span": pa.array(span[keep]), "doc": pa.array(doc[keep]),
            "start": pa.array(start[keep]), "size": pa.array(size[keep]), "repeat": pa.array(repeat[keep]),
            "across": pa.array(across[keep])})

    return rows.mapInArrow(run, f"{RUN_FIELDS}, repeat boolean, across boolean")


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of 100 bytes that also starts earlier.

    Earlier is in a text with a smaller key (an integer), or before in the same
    text; strings are judged on the input, don't cross texts and may overlap.
    Returns each row of `docs` as the struct `row`, with `kept` (binary, the
    remaining bytes), `units` (bytes), `removed` and `stretches` (unbroken
    removed stretches).  A null text has no bytes.  Rows with a null key keep
    all bytes and count for no other row.  Rows that share a key are taken for
    one text: they don't repeat each other.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = splitters(run_rows(docs.sample(SAMPLE, seed=1), key, text, TextBytes), ranges)
    table = work_path(spark, "suffixes")
    dealt = _dealt(run_rows(docs, key, text, TextBytes), cuts).repartitionById(ranges, "range")
    _sorted_ranges(dealt, cuts).write.parquet(table)
    found = spark.read.parquet(table)
    inside = found.where("NOT across").select("doc", place_of_run().alias("place"), "repeat")
    judged = inside.union(judged_runs(found.where("across")))
    places = repeated_places(docs, key, text, judged, TextBytes)
    return cut_texts(docs, key, text, places, TextBytes, "binary")


def string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, bytes and stretches removed as repeats, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "row.doc_id", F.col("units").alias("n_bytes"), F.col("removed").alias("n_removed"),
        F.col("stretches").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
