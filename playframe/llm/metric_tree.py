"""Exact search for the highest inner products with a paged M-tree.

Vectors get one more coordinate that gives all of them the same length; the
highest inner products then belong to the nearest vectors, and distances obey
the triangle inequality.  Sampled pivots deal the vectors out to subtrees of
limited size; a crowded pivot has several.  A subtree has pages, each with a
centre, a covering radius, and every member's distance to the centre.

Queries come in blocks.  A block searches a subtree page by page, nearest first.
The distance of a query to the centre, less the radius, rules out whole pages;
less a member's own stored distance, it rules out members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUBTREE_ROWS = 8192
PAGE_ROWS = 256
PIVOTS = 64
QUERY_BLOCK = 1024
_SLACK = 1e-6


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, sizes.max(initial=0))))
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = column.flatten().to_numpy()
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * a @ b.T, 0))


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with a last coordinate that makes all as long as `length`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0))])


class Page:
    """A leaf of the tree: members near one centre, in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lifted = _lifted(self.vectors, length)
        self.centre = lifted.mean(axis=0, keepdims=True)
        self.to_centre = _distances(lifted, self.centre)[:, 0]
        self.radius = self.to_centre.max()


def pages(ids: np.ndarray, vectors: np.ndarray, length: float) -> list[Page]:
    """Halve the members between two far ones until they fit a page."""
    found, waiting = [], [np.arange(len(ids))]
    while waiting:
        part = waiting.pop()
        if len(part) <= PAGE_ROWS:
            found.append(Page(ids[part], vectors[part], length))
            continue
        members = vectors[part]
        one = members[_distances(members, members[:1])[:, 0].argmax()]
        other = members[_distances(members, one[None])[:, 0].argmax()]
        order = np.argsort(members @ (one - other), kind="stable")
        waiting += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return found


def search(tree: list[Page], ids: np.ndarray, queries: np.ndarray, k: int, length: float) -> tuple[np.ndarray, ...]:
    """The k highest inner products of each query in a subtree: query, member, score.  Ties go to smaller ids."""
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    squares = (queries ** 2).sum(1) + length ** 2
    slack = _SLACK * (1 + np.sqrt(squares))
    to_centre = _distances(lifted, np.concatenate([p.centre for p in tree]))
    nearest = to_centre - np.array([p.radius for p in tree])
    least = np.full(len(queries), -np.inf)
    query, member, score = (np.zeros(0, dtype=t) for t in (np.int64, np.int64, float))
    for at in np.argsort(nearest.min(axis=0)):
        page = tree[at]
        reach = np.where(np.isinf(least), np.inf, np.sqrt(np.maximum(squares - 2 * least, 0))) + slack
        asking = np.flatnonzero(nearest[:, at] <= reach)
        if not len(asking):
            continue
        apart = np.abs(to_centre[asking, at][:, None] - page.to_centre[None]) <= reach[asking][:, None]
        near = np.flatnonzero(apart.any(axis=0))
        products = queries[asking] @ page.vectors[near].T
        q, m = np.nonzero((products >= least[asking][:, None]) & (page.ids[near][None] != ids[asking][:, None]))
        query, member = np.append(query, asking[q]), np.append(member, page.ids[near[m]])
        score = np.append(score, products[q, m])
        order = np.lexsort((member, -score, query))
        query, member, score = query[order], member[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        least[query[rank == k - 1]] = score[rank == k - 1]
        query, member, score = (x[rank < k] for x in (query, member, score))
    return ids[query], member, score


def highest_products(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """Columns `query_id`, `rank` (from 1), key and `score`: the k highest inner products of each query.

    `queries` is a condition on the columns of `vectors`; each such row is compared with
    all rows of another key.  Vectors are arrays of whole numbers; the shorter
    of two counts as ending in zeros.  Rows with a null key, vector or component
    take no part, so a query has fewer than k rows only if there are no more.
    Scores are exact up to 2**53.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length, width, asked = rows.agg(F.max(square), F.max(F.size("vector")), F.count_if("asks")).first()
    length, width = float(length or 0) ** 0.5, int(width or 0)
    sampled = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _matrix(sampled, width) if len(sampled) else np.zeros((1, width))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _distances(_matrix(batch.column("vector"), width), pivots).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(near)], names=["id", "vector", "pivot"])

    dealt = rows.mapInArrow(deal, "id long, vector array<double>, pivot long")
    crowds = dealt.groupBy("pivot").agg(F.ceil(F.count("*") / SUBTREE_ROWS).alias("parts"))
    subtrees = dealt.join(F.broadcast(crowds), "pivot").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    blocks = -(-int(asked or 0) // QUERY_BLOCK)
    asking = (rows.where("asks").groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).alias("block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    members = subtrees.groupBy("pivot", "part").agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    # Each block of queries meets each subtree once: the stated queries against all rows.
    pairs = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))).join(asking, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k_row in range(len(batch)):
                (ids, found), (asks, wanted) = (
                    (part.field("id").to_numpy(), _matrix(part.field("vector"), width))
                    for part in (batch.column(c).slice(k_row, 1).flatten() for c in ("members", "queries")))
                query, member, score = search(pages(ids, found, length), asks, wanted, k, length)
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(query), "id": pa.array(member),
                                                  "score": pa.array(score.astype(np.int64))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.select("members", "queries").mapInArrow(run, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product, in 64ths."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return highest_products(rows.where(finite).select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0)
