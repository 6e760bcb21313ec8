"""Reproducible train/test splits and cross-validation folds.

Assignments depend only on a seed and the row keys (a seeded hash orders the
rows), never on partitioning or file order.  Counts are exact: rows are
ranked by hash inside each class with :func:`exact_rank`, and cut at per-class
quotas computed on the small table of class counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.operators.ranking import (ROWS_PER_BUCKET, _bucket_count, exact_rank, hash_bucket,
                                         range_bucket, uniform_hash)


def _hash_ranked(df: DataFrame, keys: Sequence[str], seed: int, group: Sequence[str],
                 rows_per_bucket: int) -> DataFrame:
    buckets = _bucket_count(df, group, rows_per_bucket)
    hashed = df.withColumn("_u", uniform_hash(seed, *keys))
    return exact_rank(hashed, list(group), ["_u", *keys], hash_bucket(F.col("_u"), buckets)).drop("_u")


def holdout_split(df: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = 42,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``split``: the ``round(test_share * n)`` rows first in seeded-hash order are 'test'."""
    n = df.count()
    n_test = int(math.floor(test_share * n + 0.5))
    ranked = _hash_ranked(df, keys, seed, [], rows_per_bucket)
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_rank")


def stratified_quotas(counts: dict, share: float) -> dict:
    """Per-class test counts: ``floor(share * c)`` plus one for the classes with the largest
    remainders until the total is ``ceil(share * n)``; ties go to the smaller class label."""
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    base = {k: math.floor(share * c + 1e-9) for k, c in counts.items()}
    extra = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), str(k)))
    for k in order[:max(0, extra)]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test_share: float = 0.25,
                     seed: int = 42, validation_share: float | None = None,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``split`` keeping each class's share in every part.

    The test part holds ``ceil(test_share * n)`` rows, each class within one
    row of its share.  With ``validation_share``, the test part of each class is
    cut again: its first ``round(validation_share * t)`` rows in hash order
    become 'validation'.  :func:`holdout_split` with the same seed tests on the first
    rows too, so what it trains on holds next to no validation rows.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, test_share)
    spark = df.sparkSession
    rows = []
    for k, t in quotas.items():
        v = int(math.floor(validation_share * t + 0.5)) if validation_share is not None else 0
        rows.append((k, t, v))
    quota_df = spark.createDataFrame(rows, f"_label {df.schema[label].dataType.simpleString()}, _t bigint, _v bigint")
    ranked = _hash_ranked(df, keys, seed, [label], rows_per_bucket)
    # One row per class: a bounded table.
    joined = ranked.join(F.broadcast(quota_df), ranked[label].eqNullSafe(quota_df["_label"]), "left")
    split = (F.when(F.col("_rank") >= F.col("_t"), "train")
             .when(F.col("_rank") < F.col("_v"), "validation").otherwise("test"))
    return joined.withColumn("split", split).drop("_rank", "_label", "_t", "_v")


def stratified_folds(df: DataFrame, label: str, order: Sequence[str], k: int = 5,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``fold``: each class, in ``order``, cut into ``k`` consecutive blocks whose sizes
    differ by at most one, larger blocks first (unshuffled stratified folds)."""
    buckets = _bucket_count(df, [label], rows_per_bucket)
    ranked = exact_rank(df, [label], list(order), range_bucket(df, order[0], buckets))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c")).withColumnRenamed(label, "_label")
    joined = ranked.join(F.broadcast(sizes), ranked[label].eqNullSafe(sizes["_label"]), "left")
    q = F.floor(F.col("_c") / k)
    rem = F.col("_c") - q * k
    big = rem * (q + 1)
    r = F.col("_rank")
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1))))
    return joined.withColumn("fold", fold.cast("int")).drop("_rank", "_label", "_c")
