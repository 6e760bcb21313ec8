"""Column statistics computed in single distributed passes.

Exact quantiles use distributed selection: an approximate-quantile pass
brackets the wanted ranks, a counting pass checks the bracket, and the pass
repeats on the bracketed rows until at most ``max_band`` values remain; only
those (grouped by value) reach the driver.  No column is collected whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns in table order (not text, boolean or dates)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _clean(c: str, dtype: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        col = F.when(~F.isnan(col), col)
    return col.cast("double")


def exact_rank_values(df: DataFrame, ranks: dict[str, list[int]], accuracy: int = 10_000,
                      max_band: int = 100_000) -> dict[str, list[float | None]]:
    """Values at 1-based ascending ranks among the non-null, non-NaN values of each column.

    Each wanted rank (adjacent ranks share one) is a unit with its own bracket
    ``lo <= v <= hi``.  A round counts, in one pass for all units, the rows
    inside each bracket and their approximate number of distinct values; a
    unit whose bracket holds at most ``max_band`` rows (or few distinct
    values) is read grouped by value and resolved.  The others get a narrower
    bracket from approximate quantiles of their band (rank error at most
    ``band / accuracy``, widened by twice that), kept only when a counting
    pass proves the wanted ranks remain inside.  A round that narrows no bracket
    makes the next one look closer, so every rank is found in the end.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cols = list(ranks)
    clean = df.select(*[_clean(c, dtypes[c]).alias(f"_v{i}") for i, c in enumerate(cols)])
    units: list[tuple[int, list[int]]] = []
    for i, c in enumerate(cols):
        group: list[int] = []
        for k in sorted(set(ranks[c])):
            if group and k - group[-1] > 1:
                units.append((i, group))
                group = []
            group.append(k)
        if group:
            units.append((i, group))
    lo: dict[int, float | None] = {u: None for u in range(len(units))}
    hi: dict[int, float | None] = {u: None for u in range(len(units))}
    below = {u: 0 for u in range(len(units))}
    found: dict[tuple[int, int], float | None] = {}

    def value(u: int) -> Column:
        return F.col(f"_v{units[u][0]}")

    def inside(u: int) -> Column:
        v = value(u)
        cond = v.isNotNull()
        if lo[u] is not None:
            cond = cond & (v >= F.lit(lo[u]))
        if hi[u] is not None:
            cond = cond & (v <= F.lit(hi[u]))
        return cond

    pending = list(range(len(units)))
    while pending:
        counts = clean.agg(*[F.count(F.when(inside(u), 1)).alias(f"n{u}") for u in pending],
                           *[F.approx_count_distinct(F.when(inside(u), value(u))).alias(f"d{u}")
                             for u in pending]).first()
        ready = [u for u in pending if counts[f"n{u}"] <= max_band or counts[f"d{u}"] <= max_band // 4]
        wide = [u for u in pending if u not in ready]
        if ready:
            grouped_rows = (clean.select(F.explode(F.array(*[
                F.struct(F.lit(u).alias("u"), value(u).alias("v"), inside(u).alias("keep")) for u in ready
            ])).alias("s")).where("s.keep").groupBy("s.u", "s.v").count())
            grouped: dict[int, list[tuple[float, int]]] = {u: [] for u in ready}
            for row in grouped_rows.orderBy("u", "v").toLocalIterator():
                grouped[row["u"]].append((row["v"], row["count"]))
            for u in ready:
                for k in units[u][1]:
                    found[(units[u][0], k)] = _pick(grouped[u], k - below[u])
        pending = wide
        if not wide:
            break
        err = 2.0 / accuracy
        probs = {}
        for u in wide:
            n_band = counts[f"n{u}"]
            probs[u] = (max(0.0, (units[u][1][0] - below[u]) / n_band - err),
                        min(1.0, (units[u][1][-1] - below[u]) / n_band + err))
        approx = clean.agg(*[
            F.percentile_approx(F.when(inside(u), value(u)), F.array(F.lit(probs[u][0]), F.lit(probs[u][1])),
                                accuracy).alias(f"q{u}") for u in wide]).first()
        new_lo = {u: approx[f"q{u}"][0] if probs[u][0] > 0 else None for u in wide}
        new_hi = {u: approx[f"q{u}"][1] if probs[u][1] < 1 else None for u in wide}
        check_cols = []
        for u in wide:
            band = inside(u)
            lower = F.count(F.when(band & (value(u) < F.lit(new_lo[u])), 1)) if new_lo[u] is not None else F.lit(0)
            upper = F.count(F.when(band & (value(u) <= F.lit(new_hi[u])), 1)) if new_hi[u] is not None \
                else F.count(F.when(band, 1))
            check_cols += [lower.alias(f"l{u}"), upper.alias(f"h{u}")]
        check = clean.agg(*check_cols).first()
        before = dict(lo), dict(hi)
        for u in wide:
            first_rank, last_rank = units[u][1][0], units[u][1][-1]
            old_below = below[u]
            if new_hi[u] is not None and old_below + check[f"h{u}"] >= last_rank:
                hi[u] = new_hi[u]
            if new_lo[u] is not None and old_below + check[f"l{u}"] < first_rank:
                below[u] = old_below + check[f"l{u}"]
                lo[u] = new_lo[u]
        if before == (lo, hi):
            accuracy *= 10
    return {c: [found[(i, k)] for k in ranks[c]] for i, c in enumerate(cols)}


def _pick(grouped: list[tuple[float, int]], k: int) -> float | None:
    seen = 0
    for value, count in grouped:
        seen += count
        if seen >= k:
            return value
    return None


def exact_medians(df: DataFrame, columns: Sequence[str], **kwargs) -> dict[str, float | None]:
    """Exact median of each column's non-null, non-NaN values (mean of the two middle values
    when the count is even); None for a column without values."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(*[F.count(_clean(c, dtypes[c])).alias(f"_n{i}") for i, c in enumerate(columns)]).first()
    ranks = {}
    for i, c in enumerate(columns):
        n = counts[f"_n{i}"]
        if n:
            ranks[c] = sorted({(n + 1) // 2, n // 2 + 1})
    values = exact_rank_values(df, ranks, **kwargs) if ranks else {}
    out: dict[str, float | None] = {}
    for c in columns:
        if c not in values:
            out[c] = None
        else:
            vals = values[c]
            out[c] = vals[0] if len(vals) == 1 else (vals[0] + vals[1]) / 2.0
    return out


def exact_median(df: DataFrame, column: str) -> tuple[float | None, int]:
    """Exact median and count of the non-null, non-NaN values of one column."""
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[column]
    n = df.agg(F.count(_clean(column, dtype))).first()[0]
    return exact_medians(df, [column])[column], n


def approx_median(df: DataFrame, column: str, rank_error: float = 0.01) -> tuple[float | None, int]:
    """A median whose rank lies within ``rank_error * n`` of ``n / 2``, from one sketch pass.

    The value returned is one of the column's own values.
    """
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[column]
    v = _clean(column, dtype)
    accuracy = max(100, math.ceil(2.0 / rank_error))
    row = df.agg(F.percentile_approx(v, 0.5, accuracy).alias("m"), F.count(v).alias("n")).first()
    return row["m"], row["n"]


def sample_variances(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, variance, n): sample variance and count of non-null values, one pass."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.var_samp(F.col(f"`{c}`").cast("double")).alias(f"_v{i}"),
                 F.count(F.col(f"`{c}`")).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"_n{i}") >= 2, F.col(f"_v{i}")).alias("variance"),
                 F.col(f"_n{i}").cast("bigint").alias("n"))
        for i, c in enumerate(columns)]))
    return wide.select(rows.alias("r")).select("r.*")


def _co_moments(pdf_iter, d: int, shifts: list[float]):
    """Per Arrow batch: pairwise-deletion co-moments of the shifted columns, as flat arrays."""
    import numpy as np
    import pandas as pd

    n = np.zeros((d, d)); sx = np.zeros((d, d)); sxx = np.zeros((d, d)); sxy = np.zeros((d, d))
    shift = np.asarray(shifts, dtype=float)
    for pdf in pdf_iter:
        x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift
        m = (~np.isnan(x)).astype(float)
        x = np.where(m > 0, x, 0.0)
        n += m.T @ m
        sx += x.T @ m          # [a, b] = sum of x_a over rows where a and b are present
        sxx += (x * x).T @ m
        sxy += x.T @ x
    yield pd.DataFrame({"k": list(range(4 * d * d)),
                        "v": np.concatenate([n.ravel(), sx.ravel(), sxx.ravel(), sxy.ravel()])})


def pairwise_correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_a, column_b, r): Pearson r over rows where both are non-null, for every pair
    with ``column_b`` before ``column_a``; null with fewer than two rows or a constant side.

    One pass finds per-column shifts (the means), a second builds the shifted
    co-moment matrices inside each partition with numpy (rows x columns^2
    work, Arrow batches) and sums the partial matrices by a shuffle of
    ``4 * columns^2`` cells per partition.  Only the summed matrices reach the
    driver.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    d = len(columns)
    spark = df.sparkSession
    if d < 2:
        return spark.createDataFrame([], "column_a string, column_b string, r double")
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    values = df.select(*[_clean(c, dtypes[c]).alias(f"c{i}") for i, c in enumerate(columns)])
    means = values.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)]).first()
    shifts = [float(means[f"m{i}"]) if means[f"m{i}"] is not None else 0.0 for i in range(d)]
    partial = values.mapInPandas(lambda it: _co_moments(it, d, shifts), "k int, v double")
    cells = dict(partial.groupBy("k").agg(F.sum("v").alias("v")).collect())
    import math as _m

    def cell(block: int, a: int, b: int) -> float:
        return cells.get(block * d * d + a * d + b, 0.0)

    rows = []
    for a in range(d):
        for b in range(a):
            n = cell(0, a, b)
            r = None
            if n >= 2:
                sa, sb = cell(1, a, b), cell(1, b, a)
                saa, sbb, sab = cell(2, a, b), cell(2, b, a), cell(3, a, b)
                va = saa - sa * sa / n
                vb = sbb - sb * sb / n
                cov = sab - sa * sb / n
                scale_a = max(abs(saa), 1e-300)
                scale_b = max(abs(sbb), 1e-300)
                if va > 1e-12 * scale_a and vb > 1e-12 * scale_b:
                    r = max(-1.0, min(1.0, cov / _m.sqrt(va * vb)))
            rows.append((columns[a], columns[b], r))
    return spark.createDataFrame(rows, "column_a string, column_b string, r double")


def _discretised(df: DataFrame, columns: Sequence[str], bins: int) -> tuple[DataFrame, list[str]]:
    """Each column as text: numbers (and dates, as day numbers) in equal-width bins, text and
    booleans as they are; null (and NaN) become the token ``<null>``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(fields[c], NUMERIC_TYPES + (T.DateType,))]
    def as_number(c: str) -> Column:
        col = F.col(f"`{c}`")
        if isinstance(fields[c], T.DateType):
            return F.unix_date(col).cast("double")
        if isinstance(fields[c], (T.FloatType, T.DoubleType)):
            return F.when(~F.isnan(col), col).cast("double")
        return col.cast("double")
    ranges = df.agg(*[F.min(as_number(c)).alias(f"_lo{i}") for i, c in enumerate(numeric)],
                    *[F.max(as_number(c)).alias(f"_hi{i}") for i, c in enumerate(numeric)]).first() if numeric else None
    out = []
    for c in columns:
        if c in numeric:
            i = numeric.index(c)
            lo, hi = ranges[f"_lo{i}"], ranges[f"_hi{i}"]
            v = as_number(c)
            if lo is None or hi is None or hi == lo:
                binned = F.when(v.isNotNull(), F.lit("0"))
            else:
                binned = F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * bins), F.lit(bins - 1)).cast("string")
            out.append(F.coalesce(binned, F.lit("<null>")).alias(c))
        else:
            out.append(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("<null>")).alias(c))
    return df.select(*out), numeric


def mutual_information(df: DataFrame, targets: Sequence[str], exclude: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """(target, feature, mutual_information) in nats for every target and every other column.

    Numbers fall in ``bins`` equal-width bins over their range, null is a value
    of its own.  Rows are unpivoted once to (feature, x, target values...) and
    counted with a partial (map-side) aggregation; the per-target joint counts
    and the sums run on that small table of counts.
    """
    from pyspark.sql import Window

    columns = [c for c in df.columns if c not in exclude]
    disc, _ = _discretised(df, columns, bins)
    tnames = [f"_t{i}" for i in range(len(targets))]
    exploded = disc.select(*[F.col(f"`{t}`").alias(n) for t, n in zip(targets, tnames)], F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").alias("x")) for f in columns])).alias("p"))
    joint_all = exploded.groupBy("p.feature", "p.x", *tnames).agg(F.count(F.lit(1)).alias("n_all"))
    per_target = joint_all.select("feature", "x", "n_all", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(n).alias("y")) for t, n in zip(targets, tnames)])).alias("t"))
    joint = (per_target.where(F.col("t.target") != F.col("feature"))
             .groupBy("t.target", "feature", "x", "t.y").agg(F.sum("n_all").alias("n_xy")))
    pair = Window.partitionBy("target", "feature")
    joint = (joint
             .withColumn("n", F.sum("n_xy").over(pair))
             .withColumn("n_x", F.sum("n_xy").over(Window.partitionBy("target", "feature", "x")))
             .withColumn("n_y", F.sum("n_xy").over(Window.partitionBy("target", "feature", "y"))))
    term = (F.col("n_xy") / F.col("n")) * F.log(F.col("n_xy") * F.col("n") / (F.col("n_x") * F.col("n_y")))
    return (joint.groupBy("target", "feature")
            .agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mutual_information")))


def narrowest_types(df: DataFrame) -> DataFrame:
    """(column_name, source_type, narrowed_type): integers to the narrowest of tinyint,
    smallint, int, bigint holding their range; doubles to float; others unchanged."""
    fields = df.schema.fields
    ints = [f.name for f in fields if isinstance(f.dataType, INTEGER_TYPES)]
    stats = df.agg(*[F.min(f"`{c}`").alias(f"_lo{i}") for i, c in enumerate(ints)],
                   *[F.max(f"`{c}`").alias(f"_hi{i}") for i, c in enumerate(ints)]).first() if ints else None
    limits = [("tinyint", -128, 127), ("smallint", -32768, 32767),
              ("int", -2147483648, 2147483647), ("bigint", -(2 ** 63), 2 ** 63 - 1)]
    rows = []
    for f in fields:
        source = f.dataType.simpleString()
        narrowed = source
        if f.name in ints:
            i = ints.index(f.name)
            lo, hi = stats[f"_lo{i}"], stats[f"_hi{i}"]
            if lo is not None:
                narrowed = next(name for name, a, b in limits if a <= lo and hi <= b)
        elif isinstance(f.dataType, T.DoubleType):
            narrowed = "float"
        rows.append((f.name, source, narrowed))
    spark = df.sparkSession
    return spark.createDataFrame(rows, "column_name string, source_type string, narrowed_type string")


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast every column to the type :func:`narrowest_types` finds for it."""
    plan = {r["column_name"]: r["narrowed_type"] for r in narrowest_types(df).collect()}
    return df.select(*[F.col(f"`{c}`").cast(plan[c]).alias(c) for c in df.columns])
