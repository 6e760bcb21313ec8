"""Near-duplicate join on word shingles by chosen paths.

Texts with the same set of shingles are one node.  In each run every node
follows a path of sampled shingles: the shingle with the least hash for the
run's next step.  Nodes that agree on a step stay together; a bucket that is
still large is split by the next step.  Two nodes of similarity s agree on a
step with probability s, and the number of runs follows from the wanted
recall.  Small buckets are compared pair by pair on sketches.

What is joined that way is a loose group.  Within each, the exact Jaccard
similarity of all pairs is computed from the texts, in blocks, and only counts
and a spanning set of links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import mix, word_blocks
from playframe.llm.components import components
from playframe.llm.shingles import shingle_sets, sketches
from playframe.session import work_path

SIMILARITY = 0.8
RECALL = 0.999
STEPS = 4
SMALL_BUCKET = 64
BLOCK_TEXTS = 256


def runs_for(recall: float, similarity: float, steps: int = STEPS) -> int:
    """Runs needed so that a pair just similar enough shares some whole path with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** steps))


def _signatures(docs: DataFrame, key: str, text: str, places: int) -> DataFrame:
    """Key, fingerprint of the set of shingles (null without words) and sketch of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column("text")):
                shingles, bounds = shingle_sets(words)
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles))])
                sketch = sketches(shingles, bounds, places).view(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(first, last - first),
                    "node": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=np.diff(bounds) == 0),
                    "sketch": pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), places).cast(
                        pa.list_(pa.int32()))})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, node long, sketch array<int>"))


def _buckets(nodes: DataFrame, runs: int, steps: int, small: int) -> DataFrame:
    """Rows `path`, `node`: small buckets of nodes on one path, and what the last step left together."""
    step = lambda k: F.get(F.col("sketch"), F.col("run") * steps + k)
    rows = (nodes.select("node", "sketch", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
            .select("node", F.xxhash64("run", step(0)).alias("path"),
                    F.array(*(step(k) for k in range(1, steps))).alias("more")))
    found = []
    for k in range(steps):
        sizes = rows.groupBy("path").count().where("count > 1")
        sized = rows.join(sizes, "path")
        last = k == steps - 1
        found.append((sized if last else sized.where(F.col("count") <= small)).select("path", "node"))
        rows = sized.where(F.col("count") > small).select(
            "node", F.xxhash64("path", F.get("more", F.lit(k))).alias("path"), "more")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _roots(alike: np.ndarray) -> np.ndarray:
    """The first member that each member of a small group is joined to."""
    roots = np.arange(len(alike))
    while True:
        near = np.where(alike, roots[None, :], len(alike)).min(axis=1)
        near = np.minimum(roots, near)
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def _alike(buckets: DataFrame, least: float, small: int) -> DataFrame:
    """Links `a`, `b` that join what is alike by sketch in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        path, node = table.column("path").to_numpy(), table.column("node").to_numpy()
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(path), -1)
        order = np.lexsort((node, path))
        starts = np.flatnonzero(np.diff(path[order], prepend=path[order[0]] + 1))
        links = []
        for a, b in zip(starts, np.append(starts[1:], len(order))):
            rest = order[a:b]
            if len(rest) <= small:
                roots = _roots((sketch[rest][:, None] == sketch[rest][None]).mean(axis=2) >= least)
                links.append(np.stack([node[rest], node[rest[roots]]]))
                continue
            while len(rest) > 1:  # all share a whole path: nearly all are like the first
                near = (sketch[rest] == sketch[rest[0]]).mean(axis=1) >= least
                links.append(np.stack([node[rest[near]], np.full(near.sum(), node[rest[0]])]))
                rest = rest[~near]
        both = np.concatenate(links, axis=1)
        both = np.unique(both[:, both[0] != both[1]], axis=1)
        yield pa.RecordBatch.from_pydict({"a": pa.array(both[0]), "b": pa.array(both[1])})

    return buckets.repartition("path").mapInArrow(run, "a long, b long").distinct()


def _compared(groups: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison of each pair of blocks: rows node, `linked` (texts) and `other`, the first node linked."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("node", "ascending")])
        node, side, copies = (table.column(k).to_numpy() for k in ("node", "side", "copies"))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        often = np.bincount(column) > 1
        place = np.cumsum(often) - 1
        row, column = row[often[column]], place[column[often[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for first in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[row[a:b], column[a:b] - first] = 1
            shared += part @ part.T
        alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(alike, False)
        if side[-1]:
            alike &= side[:, None] != side[None, :]
        roots = _roots(alike)
        return pa.table({"node": node, "linked": alike @ copies, "other": node[roots]})

    return groups.groupBy("root", "first", "second").applyInArrow(run, "node long, linked long, other long")


def _shingles(docs: DataFrame, members: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of `members` with the shingles of the text that stands for each node."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    joined = texts.join(members.hint("shuffle_hash"), texts["id"] == members["key"]).drop("id", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_blocks(batch.column("text")):
                shingles, bounds = shingle_sets(words)
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                columns = {k: batch.column(k).slice(first, last - first) for k in ("node", "root", "copies", "blocks")}
                yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(sets, pa.binary())})

    return joined.mapInArrow(run, "node long, root long, copies long, blocks long, shingles binary")


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                       recall: float = RECALL) -> DataFrame:
    """One row for each row of `docs`: key, `class_id` and `n_links`.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least `similarity`; a shorter text has one shingle of all its
    words.  `n_links` counts the other rows linked to the row, exact copies too.
    `class_id` is the least key that links lead to.  A text that is null or has
    no words is linked to nothing and is its own class, as is a row with a null
    key.  Rows that share a key are texts of their own.
    """
    spark = docs.sparkSession
    runs = runs_for(recall, similarity)
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (runs * STEPS))
    table = work_path(spark, "signatures")
    _signatures(docs, key, text, runs * STEPS).write.parquet(table)
    rows = spark.read.parquet(table)
    known = rows.where("node IS NOT NULL AND key IS NOT NULL")
    nodes = known.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    sketch = known.groupBy("node").agg(F.first("sketch").alias("sketch"))
    buckets = _buckets(sketch, runs, STEPS, SMALL_BUCKET)
    loose = components(_alike(buckets.join(sketch, "node"), least, SMALL_BUCKET))
    blocks = loose.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("long").alias("blocks"))
    members = loose.join(blocks, "root").join(nodes, "node").select("node", "root", "copies", "blocks", "key")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = (_shingles(docs, members, key, text).withColumn("own", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "root", "copies", "shingles", F.least("own", "with").alias("first"),
                     F.greatest("own", "with").alias("second"), (F.col("own") > F.col("with")).alias("side")))
    compared = work_path(spark, "links")
    _compared(pairs, similarity).write.parquet(compared)
    links = spark.read.parquet(compared)
    classes = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    joined = nodes.join(classes, "node", "left").join(counts, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    least_key = joined.groupBy("root").agg(F.min("key").alias("class_id"))
    facts = joined.join(least_key, "root").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    at = F.when(F.col("key").isNotNull(), F.col("node"))
    return (rows.select("key", at.alias("node")).join(facts, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return link_similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
