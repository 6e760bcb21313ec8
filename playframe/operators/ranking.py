"""Exact row numbers inside (possibly huge) groups without putting a group in one task.

A window partitioned by class would send a whole class, possibly a third of
the table, to one task.  Instead rows are cut into ordered buckets (ranges of
the order key), counted per (group, bucket), turned into bucket offsets on
that small table, and numbered inside each (group, bucket) window.  The sum
is the exact 0-based rank of the row in its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playframe.session import work_path

ROWS_PER_BUCKET = 1_000_000


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit hash of the key columns mapped to [0, 1); the same for any partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))


def _bucket_count(df: DataFrame, group: Sequence[str], rows_per_bucket: int) -> int:
    if group:
        largest = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    else:
        largest = df.count()
    return max(1, math.ceil(largest / rows_per_bucket))


def exact_rank(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], bucket_of: Column,
               out: str = "_rank") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its ``group`` under ``order``.

    ``bucket_of`` must be non-decreasing in ``order`` (a coarse version of the
    order key); rows are numbered inside (group, bucket) windows and shifted
    by the sizes of the earlier buckets of the group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    with_bucket = df.withColumn("_bucket", bucket_of)
    sizes = with_bucket.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order_cols)
    ranked = with_bucket.withColumn("_inner", F.row_number().over(inner) - 1)
    # (group, bucket) offsets: one row per bucket of each group, a bounded table.
    joined = ranked.join(F.broadcast(offsets), [*group, "_bucket"], "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_inner")).cast("bigint")).drop(
        "_bucket", "_offset", "_inner")


def hash_bucket(u: Column, buckets: int) -> Column:
    """Bucket of a [0, 1) hash value: equal-width ranges keep the hash order."""
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")


def range_bucket(df: DataFrame, column: str, buckets: int) -> Column:
    """Bucket of a numeric key from approximate quantile bounds (order preserving)."""
    if buckets <= 1:
        return F.lit(0)
    bounds = sorted(set(df.approxQuantile(column, [i / buckets for i in range(1, buckets)], 0.5 / buckets)))
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(column).cast("double"))).cast("int")


def prefix_totals(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str], bucket_of: Column,
                  prefix: str = "_before_") -> DataFrame:
    """Add, per value column, its total over rows of the same group strictly earlier in ``order``.

    ``order`` must be unique within a group.  Bucketed like :func:`exact_rank`:
    totals of earlier buckets come from a small (group, bucket) table, totals
    inside the bucket from a bounded window.
    """
    with_bucket = df.withColumn("_bucket", bucket_of)
    sums = with_bucket.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_b_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "_bucket", *[F.coalesce(F.sum(f"_b_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}")
                                               for v in values])
    inner = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_bucket.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"_i_{v}") for v in values])
    joined = ranked.join(F.broadcast(offsets), [*group, "_bucket"], "left")
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_i_{v}")).alias(f"{prefix}{v}") for v in values])


def running_totals(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                   prefix: str = "_upto_") -> DataFrame:
    """Add, per value column, its total over the rows of the group up to this one in ``order``, itself included.

    ``order`` must be unique within a group.  The rows are sorted into ranges of
    (group, order) and written, so that the ranges stay as they are when an
    executor is lost; totals of a group's earlier ranges come from a table with
    one row per group and range.
    """
    path = work_path(df.sparkSession, "ranges")
    df.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*group, "_range").agg(*[F.sum(v).alias(f"_s_{v}") for v in values]).select(
        *group, "_range", *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_b_{v}") for v in values])
    within = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("*", *[F.sum(v).over(within).alias(f"_w_{v}") for v in values])
            .join(before, [*group, "_range"])
            .select(*df.columns, *[(F.col(f"_w_{v}") + F.col(f"_b_{v}")).alias(f"{prefix}{v}") for v in values]))
