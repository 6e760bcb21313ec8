"""Quality rules: fixed limits on words and repeats, then robust outliers of each language and source.

Each text's statistics, transformed to a common scale, are one vector.  For each
language and source, the minimum covariance determinant gives the centre and
the covariance of the most concentrated three quarters of the vectors:
starting from medians, concentration steps keep the nearest vectors and fit
again until the determinant stops falling.  Texts too far from the centre, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import BYTE_CODES, Fingerprints, Words, text_ranges
from playframe.session import work_path

REPEAT_WINDOW = 5
CORE = 0.75
TAIL = 1e-3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Natural spread of each statistic: what varies less is no evidence.
FLOORS = (0.15, 0.7, 0.7, 0.7)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _again(text: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which prints equal an earlier one of the same text, and which have any equal there."""
    order = np.lexsort((np.arange(len(text)), prints, text))
    same = (text[order][1:] == text[order][:-1]) & (prints[order][1:] == prints[order][:-1])
    later, shared = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """STATISTICS of each text of a block."""
    words = Words(data, bounds)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    start, end = breaks[:-1], breaks[1:]
    end = end - (data[end - 1] == 10)
    in_words = np.concatenate([[0], np.cumsum(inside)])
    full = in_words[end] > in_words[start]
    start, end = start[full], end[full]
    lines, _ = _again(np.searchsorted(bounds, start, side="right") - 1, Fingerprints(BYTE_CODES[data]).of(start, end))
    line_starts = np.zeros(len(data), dtype=bool)
    line_starts[start[lines]] = True
    first, window = words.first_word, REPEAT_WINDOW
    at = np.arange(max(0, len(words) - window + 1))
    at = at[at + window <= first[words.text[at] + 1]]
    _, shared = _again(words.text[at], Fingerprints(words.codes).of(at, at + window))
    change = np.zeros(len(words) + window + 1, dtype=np.int32)
    change[at[shared]] += 1
    change[at[shared] + window] -= 1
    return {"n_words": np.diff(first), "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": _per_text(_SYMBOL[data], bounds), "n_dup_lines": _per_text(line_starts, bounds),
            "n_repeat_words": _per_text(np.cumsum(change[:len(words)]) > 0, first)}


def _chi_square(x: float, half: int) -> float:
    """Distribution function of the chi-square law with 2 * half degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def _quantile(share: float, half: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, half) < share else (low, middle)
    return high


def _fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and determinant from each group's sums over its core."""
    size = len(FLOORS)
    upper = np.triu_indices(size)
    widen = CORE / _chi_square(_quantile(CORE, size // 2), size // 2 + 1)
    for frame in frames:
        count = frame["n"].to_numpy(dtype=float)[:, None]
        sums, products = (np.stack(frame[k].to_list()) if len(frame) else np.zeros((0, 0)) for k in ("sums", "products"))
        rows = []
        for n, s, p in zip(count, sums, products):
            centre, second = s / n, np.zeros((size, size))
            second[upper] = p / n
            second = second + np.triu(second, 1).T
            covariance = widen * (second - np.outer(centre, centre)) + np.diag(np.square(FLOORS))
            rows.append((centre, np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
        yield pd.DataFrame({"part": frame["part"], "centre": [r[0] for r in rows], "inverse": [r[1] for r in rows],
                            "spread": [r[2] for r in rows]})


def _distance():
    """Squared Mahalanobis distance of the vector x0, x1, ... from its group's centre."""
    size = len(FLOORS)
    away = [F.col(f"x{k}") - F.get("centre", F.lit(k)) for k in range(size)]
    return sum(away[i] * away[j] * F.get("inverse", F.lit(i * size + j)) for i in range(size) for j in range(size))


def core_fits(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant of each `part`: columns part, centre, inverse, spread (log determinant)."""
    spark, size = vectors.sparkSession, len(FLOORS)
    sums = [F.sum(f"x{k}") for k in range(size)]
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(size) for j in range(i, size)]
    medians = vectors.groupBy("part").agg(F.array(*(F.percentile_approx(f"x{k}", 0.5) for k in range(size))).alias("centre"))
    start = np.diag(1 / np.square(FLOORS)).ravel().tolist()
    fits, best = medians.withColumn("inverse", F.array(*map(F.lit, start))), math.inf
    while True:
        measured = vectors.join(fits, "part").withColumn("distance", _distance())
        reach = measured.groupBy("part").agg(F.percentile_approx("distance", CORE).alias("reach"))
        core = measured.join(reach, "part").where("distance <= reach").groupBy("part").agg(
            F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))
        table = work_path(spark, "fits")
        core.mapInPandas(_fitted, "part string, centre array<double>, inverse array<double>, spread double"
                         ).write.parquet(table)
        new = spark.read.parquet(table)
        total = new.agg(F.sum("spread")).first()[0]
        if total is None or total > best - 1e-3:
            return new if best == math.inf else fits
        fits, best = new, total


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row for each row of `docs`: key, STATISTICS, `base_failed`, `distance` (squared) and `kept`.

    A text fails the fixed limits with fewer than 10 words or with more than a
    fifth of its words in repeated stretches; those texts take no part in the
    fits.  Others are kept unless their distance is beyond what one normal
    vector in 1,000 reaches.  Null is a language or source of its own; a null
    text has no words.  Rows with equal or null keys are judged one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_ranges(batch.column("text")):
                found = {k: pa.array(v.astype(np.int64)) for k, v in text_statistics(data, bounds).items()}
                rest = {k: batch.column(k).slice(first, last - first) for k in ("key", "part")}
                yield pa.RecordBatch.from_pydict(rest | found)

    kind = docs.schema[key].dataType.simpleString()
    table = work_path(docs.sparkSession, "statistics")
    (docs.select(F.col(key).alias("key"), F.to_json(F.struct(*groups)).alias("part"), F.col(text).alias("text"))
     .mapInArrow(run, f"key {kind}, part string, " + ", ".join(f"{k} long" for k in STATISTICS)).write.parquet(table))
    # Short texts lean towards a common word length, as their own mean is uncertain.
    share = lambda k: F.log1p(100 * F.col(k) / (F.col("n_words") + 20))
    rows = (docs.sparkSession.read.parquet(table)
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("x0", F.log((F.col("word_chars") + 300) / (F.col("n_words") + 50)))
            .withColumns({f"x{k}": share(name) for k, name in enumerate(STATISTICS[2:], 1)}))
    fits = core_fits(rows.where("NOT base_failed"))
    judged = rows.join(fits, "part", "left").withColumn("distance", _distance())
    near = F.coalesce(F.col("distance") <= _quantile(1 - TAIL, len(FLOORS) // 2), F.lit(True))
    return judged.select(F.col("key").alias(key), *STATISTICS, "base_failed", "distance",
                         (~F.col("base_failed") & near).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
