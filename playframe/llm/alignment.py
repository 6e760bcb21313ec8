"""Aligning the tokens of two vocabularies, and counting which tokens correspond.

Both vocabularies spell out the same bytes.  Where a token of each ends at one
byte, a group of tokens ends, and the two tokens are linked.  How often a pair
of ids is linked in the whole corpus says how well the tokens correspond.

Counting works outside memory.  Documents are taken in runs.  The pairs of a
run are sorted by the id of the second vocabulary, dealt into ranges of ids,
and compressed: one part with each pair and its number of links, one with the
documents of each pair.  Tasks merge the sorted parts of one range from many
runs through a heap and count each pair.  The counts, sorted in the same way,
then stream past the runs once more, which turns them into sums for every
document.  A range with more data than others is split by runs.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.llm.tokens import rank_encoder, small_slices, token_bytes, tokenizer_file
from playframe.session import work_path

RUN_BYTES = 1 << 22
RANGES = 16
MERGED_BYTES = 1 << 25
SPLIT_BYTES = 1 << 28

_ID_BITS = 22  # of ids and of links counted at once
_ID = (1 << _ID_BITS) - 1

RUNS = ("run long, keys array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
        "parts array<struct<size: bigint, pairs: binary, docs: binary>>")


def piece_file(path: str | None = None) -> str:
    """The second vocabulary: the given file, or the piece model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids of a sentencepiece model, and the bytes of each piece."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = lambda texts: model.encode(texts, num_threads=1)
        self.table = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode()
                      for k, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@lru_cache(maxsize=8)
def _sizes(table_of, path: str) -> np.ndarray:
    return np.array([len(b) for b in table_of(path)], dtype=np.int64)


@lru_cache(maxsize=2)
def _spelled(count: int) -> list[str]:
    """Every id as text, followed by each of the three marks between ids."""
    return [f"{k}{mark}" for mark in ",|;" for k in range(count)]


def _piece_table(path: str) -> list[bytes]:
    return piece_encoder(path).table


class Aligned:
    """The tokens of a block of texts: ids and end bytes for both sides, with those that end a group.

    Texts without tokens are null and empty ones, and those that either side does
    not spell out byte for byte (with one space in front).
    """

    def __init__(self, texts: list[str | None], first: str, second: str):
        pieces = piece_encoder(second)
        texts = [x or "" for x in texts]
        b = [k if b"".join(map(pieces.table.__getitem__, k)) == b" " + x.encode() else [] for k, x in
             zip(pieces.encode(texts), texts)]
        a = [k if own else b"" for k, own in zip(rank_encoder(first).encode([f" {x}" if own else "" for x, own in zip(texts, b)]), b)]
        self.a, self.b = np.frombuffer(b"".join(a), dtype="<u4").astype(np.int64), np.array([k for own in b for k in own], dtype=np.int64)
        self.first_a = np.cumsum([0, *(len(x) // 4 for x in a)])
        self.first_b = np.cumsum([0, *map(len, b)])
        end_a = np.cumsum(_sizes(token_bytes, first)[self.a])
        end_b = np.cumsum(_sizes(_piece_table, second)[self.b])
        marks = np.zeros(int(end_a[-1]) + 1 if len(end_a) else 1, dtype=np.uint8)
        marks[end_a] = 1
        marks[end_b] += 2
        self.closes_a, self.closes_b = marks[end_a] == 3, marks[end_b] == 3
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first_a))[self.closes_a]

    def groups(self) -> list[str]:
        """For each text `a1,a2|b1;a3|b2,b3`: its groups, in each the ids of both sides."""
        count = int(max(self.a.max(initial=0), self.b.max(initial=0))) + 1
        words = _spelled(1 << count.bit_length())
        count = len(words) // 3
        before_a = np.cumsum(self.closes_a) - self.closes_a
        before_b = np.cumsum(self.closes_b) - self.closes_b
        ends_a, ends_b = np.flatnonzero(self.closes_a) + 1, np.append(0, np.flatnonzero(self.closes_b) + 1)
        line = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        line[np.arange(len(self.a)) + ends_b[before_a]] = self.a + count * self.closes_a
        line[np.arange(len(self.b)) + ends_a[before_b]] = self.b + 2 * count * self.closes_b
        return ["".join(map(words.__getitem__, line[i:j].tolist()))[:-1] for i, j in
                zip((self.first_a + self.first_b)[:-1], (self.first_a + self.first_b)[1:])]


def _packed(x: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(x), 1)


def _unpacked(blob: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), dtype=kind)


def _parts(block: Aligned) -> list[dict]:
    """The links of a run, by range of second ids: sorted pairs with counts, and the documents of each pair."""
    a, b = block.a[block.closes_a], block.b[block.closes_b]
    pair = (b % RANGES) << 2 * _ID_BITS | b << _ID_BITS | a
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], block.text[order]
    fresh = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    times = np.diff(fresh, append=len(pair))
    pair, doc = pair[fresh], doc[fresh]
    heads = np.flatnonzero(np.diff(pair, prepend=-1))
    links = np.add.reduceat(times, heads) if len(heads) else times
    holders = np.diff(heads, append=len(pair))
    key = pair[heads]
    cut = np.searchsorted(key >> 2 * _ID_BITS, np.arange(RANGES + 1))
    record = np.append(heads, len(pair))[cut]
    out = []
    for i, j, p, q in zip(cut[:-1], cut[1:], record[:-1], record[1:]):
        pairs = _packed(np.stack([key[i:j] & (1 << 2 * _ID_BITS) - 1, links[i:j]]))
        docs = _packed(np.concatenate([holders[i:j], doc[p:q], times[p:q]]).astype(np.int32))
        out.append({"size": len(pairs) + len(docs), "pairs": pairs, "docs": docs})
    return out


def _runs(docs: DataFrame, key: str, text: str, first: str | None, second: str | None, run_bytes: int = RUN_BYTES) -> DataFrame:
    """One row for each run of documents: what is known of each, and its links by range."""
    kinds = pa.struct([("size", pa.int64()), ("pairs", pa.binary()), ("docs", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = tokenizer_file(first), piece_file(second)
        number = TaskContext.get().partitionId() << 32
        for part in small_slices(batches, "text", run_bytes):
            block = Aligned(part.column("text").to_pylist(), *paths)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in block.groups()]
            listed = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_pydict({
                "run": pa.array([number]), "keys": listed(part.column("key")),
                "n_a": listed(pa.array(np.diff(block.first_a))), "n_b": listed(pa.array(np.diff(block.first_b))),
                "n_groups": listed(pa.array(np.bincount(block.text, minlength=len(part)))),
                "digests": listed(pa.array(digests, pa.string())), "parts": pa.array([_parts(block)], pa.list_(kinds))})
            number += 1

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, RUNS.format(kind=docs.schema[key].dataType.simpleString())))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each pair in the sorted parts of many runs, through one heap."""
    def merged(blobs: list[bytes]) -> pa.RecordBatch:
        runs = [_unpacked(b).reshape(2, -1) for b in blobs]
        links = [iter(r[1].tolist()) for r in runs]
        lines = [(r[0] << 16 | k).tolist() for k, r in enumerate(runs)]  # which run a pair is from, in its last 16 bits
        pairs, counts = [], []
        for pair, own in groupby(heapq.merge(*lines), lambda x: x >> 16):
            pairs.append(pair)
            counts.append(sum([next(links[x & 0xFFFF]) for x in own]))
        return pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int64()), "links": pa.array(counts, pa.int64())})

    blobs, held, last = [], 0, None
    for batch in batches:
        for part, blob in zip(batch.column("part").to_pylist(), batch.column("pairs").to_pylist()):
            if blobs and (part != last or held + len(blob) > MERGED_BYTES or len(blobs) > 0xFFFF):
                yield merged(blobs)
                blobs, held = [], 0
            blobs.append(blob)
            held, last = held + len(blob), part
    if blobs:
        yield merged(blobs)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted counts as one row for each batch and range."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        cut = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        columns = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pair", "links", "best")]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part[cut[:-1]], pa.int32()),
            "counts": pa.array([_packed(np.stack([c[i:j] for c in columns])) for i, j in zip(cut[:-1], cut[1:])], pa.binary())})


def _credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs that follow the counts of their range: each document's best links and summed counts there."""
    now, counts, sorted_ = None, [], None
    for batch in batches:
        for first in range(0, len(batch), 64):
            rows = batch.slice(first, 64).to_pylist()
            found = []
            for row in rows:
                if now != (row["part"], row["split"]):
                    now, counts, sorted_ = (row["part"], row["split"]), [], None
                if row["counts"] is not None:
                    counts.append(_unpacked(row["counts"]).reshape(3, -1))
                    continue
                if sorted_ is None:
                    sorted_ = np.concatenate([np.zeros((3, 0), dtype=np.int64), *counts], axis=1)
                    sorted_ = sorted_[:, np.argsort(sorted_[0])]
                    counts = []
                pairs = _unpacked(row["pairs"]).reshape(2, -1)[0]
                docs = _unpacked(row["docs"], np.int32).astype(np.int64)
                doc, times = docs[len(pairs):].reshape(2, -1)
                at = np.repeat(np.searchsorted(sorted_[0], pairs), docs[:len(pairs)])
                sums = np.zeros((2, row["size"]), dtype=np.int64)
                np.add.at(sums[0], doc, times * sorted_[2][at])
                np.add.at(sums[1], doc, times * sorted_[1][at])
                found.append((row["run"], _packed(sums)))
            if found:
                run, sums = zip(*found)
                yield pa.RecordBatch.from_pydict({"run": pa.array(run, pa.int64()), "sums": pa.array(sums, pa.binary())})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a run."""
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            sums = sum(_unpacked(b).reshape(2, -1) for b in row.column("sums")[0].as_py())
            flat = {c: row.column(c).flatten() for c in ("keys", "n_a", "n_b", "n_groups", "digests")}
            yield pa.RecordBatch.from_pydict({
                "key": flat["keys"], "n_a": flat["n_a"], "n_b": flat["n_b"], "n_groups": flat["n_groups"],
                "n_links": flat["n_groups"], "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]),
                "groups_sha256": flat["digests"]})


def _counts(runs: DataFrame, split_bytes: int = SPLIT_BYTES) -> tuple[DataFrame, DataFrame]:
    """All pairs with their links (part, pair, links, best), and into how many splits each range goes (part, splits)."""
    spark = runs.sparkSession
    sizes = (runs.select(F.posexplode("parts.size").alias("part", "size")).groupBy("part").agg(F.sum("size").alias("size")).collect())
    splits = spark.createDataFrame([(r["part"], 1 + r["size"] // split_bytes) for r in sizes] or [(0, 1)], "part int, splits long")
    parts = (runs.select("run", F.posexplode("parts.pairs").alias("part", "pairs")).join(F.broadcast(splits), "part")
             .withColumn("split", F.pmod(F.xxhash64("run"), "splits")))
    merged = (parts.repartition("part", "split").sortWithinPartitions("part").select("part", "pairs")
              .mapInArrow(_merge, "pair long, links long"))
    second = F.shiftright("pair", _ID_BITS)
    counts = (merged.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("part", (second % RANGES).cast("int"))
              .withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("part", second))))
    return counts, splits


def _written(frame: DataFrame, name: str) -> DataFrame:
    table = work_path(frame.sparkSession, name)
    frame.write.option("compression", "lz4").parquet(table)
    return frame.sparkSession.read.parquet(table)


def token_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None,
                 second: str | None = None) -> DataFrame:
    """Columns key and `groups`: `a1,a2|b1;a3|b2,b3`, the ids of both vocabularies in each group.

    Texts without tokens have the empty string; see `align_documents`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = tokenizer_file(first), piece_file(second)
        for part in small_slices(batches, "text", RUN_BYTES):
            groups = Aligned(part.column("text").to_pylist(), *paths).groups()
            yield pa.RecordBatch.from_pydict({"key": part.column("key"), "groups": pa.array(groups, pa.string())})

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, groups string").withColumnRenamed("key", key))


def corresponding_tokens(docs: DataFrame, text: str = "text", first: str | None = None, second: str | None = None) -> DataFrame:
    """Every linked pair of ids: `first_id`, `second_id`, `links` in the corpus, and whether no other first id has more (`best`)."""
    runs = _written(_runs(docs, text, text, first, second).drop("keys"), "token-runs")
    return _counts(runs)[0].select(F.col("pair").bitwiseAND(_ID).alias("first_id"), F.shiftright("pair", _ID_BITS).alias("second_id"),
                                   "links", "best")


def align_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None,
                    second: str | None = None, run_bytes: int = RUN_BYTES, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row for each document: how its tokens in two vocabularies correspond.

    `first` is a byte-level vocabulary file, `second` a sentencepiece model, which
    puts a space before every text; the first vocabulary gets the same space.
    Columns: key, `n_a` and `n_b` (tokens), `n_groups` and `n_links`, `n_best`
    (links to the first id that the second id is most often linked with, ties
    included), `count_sum` (how often the corpus has each link, summed), and
    `groups_sha256`, a digest of what `token_groups` returns.

    Null and empty texts, and texts that a vocabulary can't spell out byte for
    byte, have no tokens: zeros and an empty digest.  Rows with equal or null keys
    are counted one by one; other columns are left out.  A run holds about
    `run_bytes` of text, and a range of ids is split so that a task reads about
    `split_bytes` of it.
    """
    kind = docs.schema[key].dataType.simpleString()
    runs = _written(_runs(docs, key, text, first, second, run_bytes), "token-runs")
    counts, splits = _counts(runs, split_bytes)
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("split")
    tables = (counts.repartition("part").sortWithinPartitions("part", "pair").select("part", "pair", "links", "best")
              .mapInArrow(_count_blocks, "part int, counts binary").join(F.broadcast(splits), "part").select("part", spread, "counts"))
    parts = (runs.select("run", F.size("keys").alias("size"), F.posexplode("parts").alias("part", "own"))
             .join(F.broadcast(splits), "part").select("part", F.pmod(F.xxhash64("run"), "splits").alias("split"), "run", "size",
                                                       "own.pairs", "own.docs"))
    sums = (tables.unionByName(parts, allowMissingColumns=True).repartition("part", "split")
            .sortWithinPartitions("part", "split", F.col("counts").isNull()).mapInArrow(_credit, "run long, sums binary"))
    known = runs.drop("parts").join(sums.groupBy("run").agg(F.collect_list("sums").alias("sums")), "run")
    return known.mapInArrow(_documents, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                        "count_sum long, groups_sha256 string").withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document correspond."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
