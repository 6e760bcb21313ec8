"""Choosing texts by importance resampling with hashed n-gram models.

Two generative models, one of target texts and one of the raw corpus, give
each bucket of hashed one- and two-token grams a probability.  A text's weight is
the ratio of its probabilities under both.  Texts are drawn without replacement
in proportion to their weights: each log weight gets Gumbel noise from a hash of
the text's key, and the k highest are taken.

Tokens are runs of letters and digits and runs of other signs.  A pair of equal
tokens has one bucket, whatever the token, so repetition shows as such.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import BYTE_CODES, Fingerprints, mix, row_schema, text_ranges
from playframe.session import work_path

BUCKETS = 10_000
TARGET_TEXTS = 5000
GRAMS = 200
LEAST_WEIGHT = 1e-5

_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def gram_buckets(data: np.ndarray, bounds: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every one- and two-token gram of a block."""
    kind = _KIND[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    real = kind[start] > 0 if len(data) else start > 0
    start, end = start[real], end[real]
    text = np.searchsorted(bounds, start, side="right") - 1
    token = Fingerprints(BYTE_CODES[data]).of(start, end)
    same_text = text[1:] == text[:-1]
    pair = np.where(token[1:] == token[:-1], np.uint64(0), mix(token[1:] * np.uint64(3) + token[:-1]))
    bucket = np.concatenate([token % np.uint64(buckets - 1) + np.uint64(1),
                             np.where(pair == 0, np.uint64(0), pair % np.uint64(buckets - 1) + np.uint64(1))[same_text]])
    return np.concatenate([text, text[1:][same_text]]), bucket.astype(np.int64)


def _gram_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How often each bucket is hit in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in text_ranges(batch.column("text")):
                counts += np.bincount(gram_buckets(data, bounds, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(buckets)), "n": pa.array(counts)})

    rows = (docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def kth_highest(frame: DataFrame, column: str, k: int) -> float | None:
    """The k-th highest value of a column of doubles without nulls; None if there are fewer rows.

    Counts in ever narrower bins find it, so no more than one bin's few rows are sorted.
    """
    low, high, above = *frame.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        width = (high - low) / 1000
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = (frame.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for found in bins:
            if above + found["n"] >= k:
                break
            above += found["n"]
        else:
            return None
        low, high = found["low"], found["high"]
    return low


def draw_by_importance(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                       least_weight: float = LEAST_WEIGHT, k: int | None = None, buckets: int = BUCKETS,
                       seed: int = 7) -> DataFrame:
    """The rows of `docs` as the struct `row`, with `log_weight`, `draw` and `selected`.

    `target` holds the texts to resemble, in a column of the same name.  `k` texts
    are selected; by default as many as have a weight above `least_weight`, the
    texts that the target model can account for.  Long texts count with the mean
    of their grams times GRAMS, so that kind and not length decides.  A text
    without grams (null, empty) has log weight 0, as have all if `target` is
    empty.  Rows with equal or null keys are drawn one by one.
    """
    raw, wanted = _gram_counts(docs, text, buckets), _gram_counts(target, text, buckets)
    # The target model leans on the raw one where its texts say little, so that no texts mean no preference.
    common = (raw + 1) / (raw.sum() + buckets)
    ratio = np.log((wanted / common + buckets) / (wanted.sum() + buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, weights = batch.column("row"), np.zeros(len(batch))
            for first, last, data, bounds in text_ranges(row.field(text)):
                owner, bucket = gram_buckets(data, bounds, buckets)
                total = np.bincount(owner, ratio[bucket], last - first)
                count = np.bincount(owner, minlength=last - first)
                weights[first:last] = total * GRAMS / np.maximum(count, GRAMS)
            yield pa.RecordBatch.from_arrays([row, pa.array(weights)], names=["row", "log_weight"])

    rows = docs.select(F.struct("*").alias("row"))
    even = (F.pmod(F.xxhash64(F.col("row")[key], F.lit(seed)), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    drawn = (rows.mapInArrow(run, row_schema(docs, "log_weight double"))
             .withColumn("draw", F.col("log_weight") - F.log(-F.log(even))))
    table = work_path(docs.sparkSession, "draws")
    drawn.select("log_weight", "draw").write.parquet(table)
    draws = docs.sparkSession.read.parquet(table)
    if k is None:
        k = draws.where(F.col("log_weight") > float(np.log(least_weight))).count()
    last = kth_highest(draws, "draw", k) if k else float("inf")
    return drawn.withColumn("selected", F.lit(True) if last is None else F.col("draw") >= last)


def good_texts(docs: DataFrame, labels: DataFrame, limit: int = TARGET_TEXTS) -> DataFrame:
    """Up to `limit` texts labelled as of good quality, in the order of a hash of their ids."""
    drawn = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def importance_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight for good text, its draw, and whether it is selected."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return draw_by_importance(docs, good_texts(docs, labels)).select("row.doc_id", "log_weight", "draw", "selected")
