"""Shared steps for removing repeated stretches of text: settling copies, closer comparison and cutting.

A window is a fixed number of consecutive units (bytes or words) of one text.
A window is a repeat if an equal one starts earlier: in a text with a smaller
key, or earlier in the same text.  Operators cut each text into runs of
windows that share an anchor and describe a run by two fingerprints: `mark`,
of content that every window of the run holds, and `span`, of all that the run
covers.

* Runs with equal `mark` and `span` are equal; all but the first are repeats.
* The first of several different runs with one `mark` may share some windows
  with another, so its windows are compared one by one.
* A run whose `mark` is its own shares nothing.

Positions of removed and undecided runs travel as one long for each: start * 2**32 + end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.buffers import mix, row_schema, text_ranges

RUN_FIELDS = "mark long, span long, doc long, start int, size int"


class Runs(NamedTuple):
    """Runs of windows: fingerprints, index of the text, first window and number of windows."""

    mark: np.ndarray
    span: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray


class Units:
    """What an operator says about a block of texts: its units and its runs.

    `first` holds the index of each text's first unit, with the end of the last text.
    """

    window: int
    first: np.ndarray

    def runs(self) -> Runs:
        """All windows of the block, as runs that share an anchor."""
        raise NotImplementedError

    def fingerprints(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent fingerprints of the window at each unit in `at`."""
        raise NotImplementedError

    def cut(self, removed: np.ndarray) -> pa.Array:
        """The texts of the block without the removed units."""
        raise NotImplementedError


UnitsOf = Callable[[np.ndarray, np.ndarray], Units]


def unit_blocks(column: pa.Array, units: UnitsOf) -> Iterator[tuple[int, int, Units]]:
    for first, last, data, bounds in text_ranges(column):
        yield first, last, units(data, bounds)


def run_starts(changes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of runs of windows; `changes` marks windows whose anchor differs from the last one's."""
    count = len(changes)
    edges = np.concatenate([first[:-1], np.maximum(first[1:] - window + 1, first[:-1])])
    changes[edges[edges < count]] = True
    start = np.flatnonzero(changes)
    end = np.append(start[1:], count)
    text = np.searchsorted(first, start, side="right") - 1
    inside = start <= first[text + 1] - window
    return start[inside], end[inside], text[inside]


def settle(runs: Runs, docs: np.ndarray) -> pa.RecordBatch:
    """The runs of one batch as rows, copies within the batch settled.

    A group of copies sends its first run and no other to the shuffle's key, so
    a hot group sends one row from each batch.  A settled run has a negative
    size and a key of its own; neighbours among them become one row.
    """
    doc = docs[runs.text]
    order = np.lexsort((runs.start, doc, runs.span, runs.mark))
    mark, span, doc, start = runs.mark[order], runs.span[order], doc[order], runs.start[order]
    size = runs.size[order]
    leads = np.ones(len(order), dtype=bool)
    leads[1:] = (mark[1:] != mark[:-1]) | (span[1:] != span[:-1])
    lead = np.flatnonzero(leads)[np.cumsum(leads) - 1] if len(order) else order
    copy = (doc != doc[lead]) | (start != start[lead])
    again = ~leads & ~copy
    kept = ~copy & ~again
    where = np.flatnonzero(copy)
    where = where[np.lexsort((start[where], doc[where]))]
    d, s, e = doc[where], start[where], start[where] + size[where]
    if len(where):
        fresh = np.ones(len(where), dtype=bool)
        fresh[1:] = (d[1:] != d[:-1]) | (s[1:] > e[:-1])
        at = np.flatnonzero(fresh)
        d, s, e = d[at], s[at], np.maximum.reduceat(e, at)
    own = mix(d.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + s.astype(np.uint64))
    join = lambda a, b, kind: pa.array(np.concatenate([a, b]).astype(kind, copy=False))
    return pa.RecordBatch.from_pydict({
        "mark": join(mark[kept].view(np.int64), own.view(np.int64), np.int64),
        "span": join(span[kept].view(np.int64), own.view(np.int64), np.int64),
        "doc": join(doc[kept], d, np.int64), "start": join(start[kept], s, np.int32),
        "size": join(size[kept], s - e, np.int32)})


def gathered(parts: list[Runs]) -> Runs:
    """Runs of several blocks as one."""
    return Runs(*(np.concatenate(x) for x in zip(*parts)))


def run_rows(docs: DataFrame, key: str, text: str, units: UnitsOf) -> DataFrame:
    """One row for each run of windows in `docs` (RUN_FIELDS); texts with a null key take no part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, _, block in unit_blocks(batch.column("text"), units):
                found = block.runs()
                parts.append(found._replace(text=found.text + first))
            if parts:
                yield settle(gathered(parts), batch.column("doc").to_numpy())

    return (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
            .mapInArrow(run, RUN_FIELDS))


def place_of_run():
    """The windows of a run as one long."""
    start = F.col("start").cast("long")
    return F.shiftleft(start, 32) + start + F.abs("size")


def judged_runs(rows: DataFrame) -> DataFrame:
    """The runs that repeat an earlier one (`repeat`) and those that may share windows: doc, place, repeat.

    One shuffle, on the mark.
    """
    equal = Window.partitionBy("mark", "span").orderBy("doc", "start")
    alike = Window.partitionBy("mark")
    return (rows.repartition("mark").withColumn("nth", F.rank().over(equal))
            .withColumn("alone", F.min("span").over(alike) == F.max("span").over(alike))
            .withColumn("repeat", (F.col("nth") > 1) | (F.col("size") < 0)).where("repeat OR NOT alone")
            .select("doc", place_of_run().alias("place"), "repeat"))


def with_places(docs: DataFrame, key: str, places: DataFrame) -> DataFrame:
    """`docs` as columns `row` (the whole row), and `places`, the list of its places."""
    lists = places.groupBy("doc").agg(F.collect_list("place").alias("places"))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.struct("*").alias("row"))
    return (rows.join(lists.hint("shuffle_hash"), rows["id"] == lists["doc"], "left").select("row", "places"))


def _flat(places: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index in the block, start and end of all places of texts first to last."""
    part = places.slice(first, last - first)
    sizes = np.diff(part.offsets.to_numpy())
    flat = part.flatten().to_numpy(zero_copy_only=False)
    valid = part.is_valid().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(last - first), sizes * valid), flat >> 32, flat & 0xFFFFFFFF


def closer_rows(docs: DataFrame, key: str, text: str, places: DataFrame, units: UnitsOf) -> DataFrame:
    """Every single window of the undecided runs, as rows like those of `run_rows`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places_ = batch.column("row"), batch.column("places")
            parts = []
            ids = row.field(key).cast(pa.int64()).fill_null(0).to_numpy()
            for first, last, block in unit_blocks(row.field(text), units):
                which, start, end = _flat(places_, first, last)
                if len(which):
                    sizes = end - start
                    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    which, start = np.repeat(which, sizes), np.repeat(start, sizes) + nth
                    parts.append(Runs(*block.fingerprints(block.first[which] + start), which + first, start,
                                      np.ones(len(start), dtype=np.int64)))
            if parts:
                yield settle(gathered(parts), ids)

    return with_places(docs, key, places).mapInArrow(run, RUN_FIELDS)


def repeated_places(docs: DataFrame, key: str, text: str, found: DataFrame, units: UnitsOf) -> DataFrame:
    """All places of repeats, from judged runs: those settled, and single windows of the others."""
    windows = closer_rows(docs, key, text, found.where("NOT repeat"), units)
    return found.where("repeat").select("doc", "place").union(
        judged_runs(windows).where("repeat").select("doc", "place"))


def cut_texts(docs: DataFrame, key: str, text: str, places: DataFrame, units: UnitsOf, kind: str) -> DataFrame:
    """Each row of `docs` as `row`, with `kept` (the rest of its text), `units`, `removed` and `stretches`.

    `units` and `removed` count units, `stretches` the unbroken stretches removed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places_ = batch.column("row"), batch.column("places")
            for first, last, block in unit_blocks(row.field(text), units):
                which, start, end = _flat(places_, first, last)
                bounds, total = block.first, int(block.first[-1])
                change = np.zeros(total + 1, dtype=np.int64)
                np.add.at(change, bounds[which] + start, 1)
                np.add.at(change, np.minimum(bounds[which] + end + block.window - 1, bounds[which + 1]), -1)
                removed = np.cumsum(change[:-1]) > 0
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                edges = bounds[:-1][bounds[:-1] < total]
                opens[edges] = removed[edges]
                each = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
                yield pa.RecordBatch.from_pydict({
                    "row": row.slice(first, last - first), "kept": block.cut(removed), "units": pa.array(np.diff(bounds)),
                    "removed": pa.array(each(removed)), "stretches": pa.array(each(opens))})

    fields = f"kept {kind}, units long, removed long, stretches long"
    return with_places(docs, key, places).mapInArrow(run, row_schema(docs, fields))
