"""Packing documents into training sequences: concatenate all token ids, then cut every `length` ids.

The first pass encodes each document once and writes its ids with the number
of ids before it in its partition.  Prefix sums over the partitions' totals, a
few numbers for each partition, give every document its place in the one long
sequence of ids; the second pass cuts at fixed places.  Only the last sequence
can be shorter than `length`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.tokens import rank_encoder, small_slices, tokenizer_file
from playframe.session import work_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def _encoded(docs: DataFrame, key: str, text: str, path: str | None, end_id: int) -> DataFrame:
    """Each document's ids with its end mark, its partition and the ids before it there."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(tokenizer_file(path))
        partition, before = TaskContext.get().partitionId(), 0
        for part in small_slices(batches, "text"):
            ids = [x + end for x in encoder.encode([x or "" for x in part.column("text").to_pylist()])]
            places = np.cumsum([before, *(len(x) // 4 for x in ids)])
            before = int(places[-1])
            yield pa.RecordBatch.from_pydict({
                "key": part.column("key"), "partition": pa.array(np.full(len(ids), partition, dtype=np.int32)),
                "before": pa.array(places[:-1]), "ids": pa.array(ids, pa.binary())})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, partition int, before long, ids binary"))


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
                   end_id: int = END_OF_DOCUMENT, path: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it starts there, where it lies in which sequence, and its ids.

    Columns: key, `start` (ids of the document before the piece), `length`,
    `ids` (binary, little-endian unsigned 32-bit), `doc_tokens` (with the end
    mark), `sequence_id` and `offset` (place in the sequence, without gaps).
    A null or empty text holds the end mark alone.  Rows with equal or null
    keys are packed one by one; other columns are left out.
    """
    spark = docs.sparkSession
    table = work_path(spark, "token-ids")
    _encoded(docs, key, text, path, end_id).write.option("compression", "zstd").parquet(table)
    encoded = spark.read.parquet(table)
    totals = sorted((r["partition"], r["ids"]) for r in encoded.groupBy("partition").agg(
        F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("ids")).collect())
    bases = dict(zip((p for p, _ in totals), accumulate((n for _, n in totals), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                ids = part.column("ids").to_pylist()
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                begin = part.column("before").to_numpy() + np.array(
                    [bases[p] for p in part.column("partition").to_pylist()], dtype=np.int64)
                pieces = (begin + sizes - 1) // length - begin // length + 1
                row = np.repeat(np.arange(len(ids)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = begin[row] // length + nth
                start = np.maximum(sequence * length, begin[row])
                end = np.minimum((sequence + 1) * length, begin[row] + sizes[row])
                spans = zip(row, (start - begin[row]) * 4, (end - begin[row]) * 4)
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key").take(pa.array(row)), "start": pa.array(start - begin[row]),
                    "length": pa.array(end - start), "ids": pa.array([ids[r][a:b] for r, a, b in spans], pa.binary()),
                    "doc_tokens": pa.array(sizes[row]), "sequence_id": pa.array(sequence),
                    "offset": pa.array(start - sequence * length)})

    kind = docs.schema[key].dataType.simpleString()
    return encoded.mapInArrow(cut, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long").withColumnRenamed("key", key)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 ids, with a checksum in place of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
