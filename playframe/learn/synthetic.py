"""Synthetic rows from a Gaussian copula, and reports comparing them with real rows.

Fit: every numerical feature keeps an empirical quantile grid, every
categorical one its level shares; rows are mapped to normal scores inside
the executors (Arrow batches, numpy), and the correlation of those scores is
one distributed aggregate.  Only grids, shares and a features x features
matrix reach the driver.  Sampling draws correlated normals per block of row
ids, so the same seed gives the same rows under any partitioning.

Reports: validity (ranges and known levels), column shapes (one minus the
Kolmogorov-Smirnov or total-variation distance), pair trends (correlation or
contingency similarity) and side-by-side value shares.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.stat import Correlation
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.operators.ranking import _bucket_count, prefix_totals, range_bucket

BLOCK = 1024

# Coefficients of Acklam's rational approximation of the inverse normal CDF,
# in the published order (a1..a6, b1..b5, c1..c6, d1..d4).
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
      -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
      -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
      4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]


def inverse_normal(p: np.ndarray) -> np.ndarray:
    """Standard normal quantile (Acklam's approximation, relative error about 1e-9)."""
    p = np.clip(np.asarray(p, dtype=float), 1e-12, 1 - 1e-12)
    out = np.empty_like(p)
    lo, hi = p < 0.02425, p > 1 - 0.02425
    mid = ~(lo | hi)
    q = np.sqrt(-2 * np.log(p[lo]))
    out[lo] = (((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
        ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    q = np.sqrt(-2 * np.log(1 - p[hi]))
    out[hi] = -(((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
        ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    q = p[mid] - 0.5
    r = q * q
    out[mid] = (((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q / \
        (((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1)
    return out


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF from the Abramowitz and Stegun 7.1.26 erf approximation."""
    z = np.asarray(x, dtype=float) / math.sqrt(2.0)
    sign = np.sign(z)
    a = np.abs(z)
    t = 1.0 / (1.0 + 0.3275911 * a)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf = sign * (1.0 - poly * np.exp(-a * a))
    return 0.5 * (1.0 + erf)


@dataclass
class GaussianCopula:
    features: list[str]
    sdtypes: dict[str, str]
    grids: dict[str, list[float]]                  # numerical: sorted quantile grid
    levels: dict[str, list[tuple[float, float]]]   # categorical: (value, share) in value order
    cholesky: list[list[float]]

    def _to_uniform(self, f: str, x: np.ndarray) -> np.ndarray:
        if self.sdtypes[f] == "categorical":
            vals = np.array([v for v, _ in self.levels[f]])
            shares = np.array([s for _, s in self.levels[f]])
            start = np.concatenate([[0.0], np.cumsum(shares)[:-1]])
            idx = np.clip(np.searchsorted(vals, x), 0, len(vals) - 1)
            return start[idx] + shares[idx] / 2
        grid = np.array(self.grids[f])
        left = np.searchsorted(grid, x, side="left")
        right = np.searchsorted(grid, x, side="right")
        return np.clip((left + right) / 2.0 / len(grid), 0.5 / len(grid), 1 - 0.5 / len(grid))

    def _from_uniform(self, f: str, u: np.ndarray) -> np.ndarray:
        if self.sdtypes[f] == "categorical":
            vals = np.array([v for v, _ in self.levels[f]])
            edges = np.cumsum([s for _, s in self.levels[f]])
            return vals[np.clip(np.searchsorted(edges, u, side="right"), 0, len(vals) - 1)]
        grid = np.array(self.grids[f])
        return grid[np.clip((u * len(grid)).astype(int), 0, len(grid) - 1)]

    def normal_scores(self, pdf: pd.DataFrame) -> np.ndarray:
        cols = []
        for f in self.features:
            x = pdf[f].to_numpy(dtype=float, na_value=np.nan)
            z = inverse_normal(self._to_uniform(f, np.nan_to_num(x, nan=0.0)))
            cols.append(np.where(np.isnan(x), 0.0, z))
        return np.column_stack(cols) if cols else np.zeros((len(pdf), 0))

    def sample_block(self, block: int, seed: int, n: int) -> pd.DataFrame:
        """Rows ``block * BLOCK`` .. (exclusive end at ``n``) in long form."""
        first = block * BLOCK
        count = min(BLOCK, n - first)
        rng = np.random.default_rng([seed, block])
        z = rng.standard_normal((count, len(self.features))) @ np.array(self.cholesky).T
        u = normal_cdf(z)
        ids = np.arange(first, first + count)
        frames = [pd.DataFrame({"row_id": ids, "feature": f, "value": self._from_uniform(f, u[:, j]).astype(float)})
                  for j, f in enumerate(self.features)]
        return pd.concat(frames, ignore_index=True)

    def sample(self, spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
        """``n`` synthetic rows as (row_id, feature, value)."""
        blocks = spark.range(0, (n + BLOCK - 1) // BLOCK, numPartitions=max(1, min(64, (n + BLOCK - 1) // BLOCK)))
        model = self

        def draw(batches):
            for pdf in batches:
                for b in pdf["id"].tolist():
                    yield model.sample_block(int(b), seed, n)

        return blocks.mapInPandas(draw, "row_id bigint, feature string, value double")


def fit_copula(real: DataFrame, features: list[str], sdtypes: dict[str, str], grid_size: int = 1000) -> GaussianCopula:
    """Fit marginals and the normal-score correlation of the ``features`` columns of ``real``."""
    numerical = [f for f in features if sdtypes[f] != "categorical"]
    categorical = [f for f in features if sdtypes[f] == "categorical"]
    grids = {}
    if numerical:
        probs = [i / (grid_size - 1) for i in range(grid_size)]
        qs = real.approxQuantile(numerical, probs, 1.0 / (4 * grid_size))
        grids = {f: sorted(q) for f, q in zip(numerical, qs)}
    levels = {f: [] for f in categorical}
    if categorical:
        counts = (real.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), F.col(f"`{f}`").cast("double").alias("v")) for f in categorical
        ])).alias("s")).select("s.*").where(F.col("v").isNotNull()).groupBy("f", "v").count())
        totals: dict[str, int] = {}
        rows = counts.orderBy("f", "v").collect()
        for r in rows:
            totals[r["f"]] = totals.get(r["f"], 0) + r["count"]
        for r in rows:
            levels[r["f"]].append((r["v"], r["count"] / totals[r["f"]]))
    model = GaussianCopula(features, dict(sdtypes), grids, levels, np.eye(len(features)).tolist())
    d = len(features)

    def scores(batches):
        for pdf in batches:
            z = model.normal_scores(pdf)
            yield pd.DataFrame({"z": list(z)})

    z = real.select(*[F.col(f"`{f}`") for f in features]).mapInPandas(scores, "z array<double>")
    corr = Correlation.corr(z.select(array_to_vector("z").alias("v")), "v").first()[0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    np.fill_diagonal(corr, 1.0)
    w, v = np.linalg.eigh((corr + corr.T) / 2)
    fixed = v @ np.diag(np.clip(w, 1e-6, None)) @ v.T
    scale = np.sqrt(np.diag(fixed))
    fixed = fixed / np.outer(scale, scale)
    model.cholesky = np.linalg.cholesky(fixed + 1e-12 * np.eye(d)).tolist()
    return model


def long_to_wide(long: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Pivot (key, feature, value) rows to one column per feature."""
    return long.groupBy(key).pivot("feature", features).agg(F.first("value"))


# --------------------------------------------------------------------------- reports

def diagnostic(real: DataFrame, synthetic: DataFrame, sdtypes: dict[str, str]) -> DataFrame:
    """(column_name, validity) per feature plus 'ALL' (mean, or 0.0 when the column sets differ)."""
    spark = real.sparkSession
    features = [f for f in sdtypes if f in real.columns]
    same = set(features) == {f for f in sdtypes if f in synthetic.columns}
    numerical = [f for f in features if sdtypes[f] != "categorical"]
    categorical = [f for f in features if sdtypes[f] == "categorical"]
    bounds = real.agg(*[x for f in numerical for x in (F.min(f"`{f}`").alias(f"lo_{f}"), F.max(f"`{f}`").alias(f"hi_{f}"))]
                      ).first() if numerical else None
    known = {f: [] for f in categorical}
    if categorical:
        seen = real.select(F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"`{f}`").cast("double").alias("v"))
                                               for f in categorical])).alias("s")).select("s.*").distinct()
        for r in seen.where(F.col("v").isNotNull()).collect():
            known[r["f"]].append(r["v"])
    checks = []
    for f in features:
        if f not in synthetic.columns:
            continue
        v = F.col(f"`{f}`")
        if f in numerical:
            ok = v.between(F.lit(bounds[f"lo_{f}"]), F.lit(bounds[f"hi_{f}"]))
        else:
            ok = v.cast("double").isin(known[f]) if known[f] else F.lit(False)
        checks += [F.count(F.when(v.isNotNull() & ok, 1)).alias(f"ok_{f}"), F.count(v).alias(f"n_{f}")]
    stats = synthetic.agg(*checks).first() if checks else None
    rows = []
    for f in features:
        if f not in synthetic.columns:
            continue
        n = stats[f"n_{f}"]
        rows.append((f, stats[f"ok_{f}"] / n if n else 1.0))
    overall = (sum(v for _, v in rows) / len(rows) if rows else 0.0) if same else 0.0
    rows.append(("ALL", overall))
    return spark.createDataFrame(rows, "column_name string, validity double")


def _value_counts(df: DataFrame, features: list[str], side: str) -> DataFrame:
    return (df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("value"))
                                          for f in features])).alias("s")).select("s.*")
            .where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side)))


def value_shares(real: DataFrame, synthetic: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, real_share, synthetic_share) over values seen on either side; 0 where absent."""
    counts = _value_counts(real, features, "r").join(_value_counts(synthetic, features, "s"), ["feature", "value"], "full")
    counts = counts.fillna(0, ["r", "s"])
    tot = Window.partitionBy("feature")
    return counts.select("feature", "value",
                         F.coalesce(F.col("r") / F.sum("r").over(tot), F.lit(0.0)).alias("real_share"),
                         F.coalesce(F.col("s") / F.sum("s").over(tot), F.lit(0.0)).alias("synthetic_share"))


def column_shapes(real: DataFrame, synthetic: DataFrame, sdtypes: dict[str, str]) -> DataFrame:
    """(column_name, metric, score): KSComplement for numerical, TVComplement for categorical."""
    features = [f for f in sdtypes if f in real.columns and f in synthetic.columns]
    shares = value_shares(real, synthetic, features)
    kinds = real.sparkSession.createDataFrame([(f, sdtypes[f]) for f in features], "feature string, sdtype string")
    shares = shares.join(F.broadcast(kinds), "feature")
    tv = (shares.where(F.col("sdtype") == "categorical").groupBy("feature")
          .agg((1 - 0.5 * F.sum(F.abs(F.col("real_share") - F.col("synthetic_share")))).alias("score"))
          .withColumn("metric", F.lit("TVComplement")))
    num = shares.where(F.col("sdtype") != "categorical")
    buckets = _bucket_count(num, ["feature"], 1_000_000)
    cum = prefix_totals(num, ["feature"], "value", ["real_share", "synthetic_share"],
                        range_bucket(num, "value", buckets))
    gap = F.abs((F.col("_before_real_share") + F.col("real_share"))
                - (F.col("_before_synthetic_share") + F.col("synthetic_share")))
    ks = (cum.groupBy("feature").agg((1 - F.max(gap)).alias("score")).withColumn("metric", F.lit("KSComplement")))
    out = tv.unionByName(ks).select(F.col("feature").alias("column_name"), "metric",
                                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
    return out


def _pair_counts(pdf_iter, features: list[str], bins: dict[str, tuple[float, float] | None]):
    """Per batch: joint counts of every feature pair's discretised values."""
    for pdf in pdf_iter:
        disc = {}
        for f in features:
            x = pdf[f].to_numpy(dtype=float, na_value=np.nan)
            if bins[f] is not None:
                lo, hi = bins[f]
                width = (hi - lo) / 10 if hi > lo else 1.0
                x = np.where(np.isnan(x), np.nan, np.clip(np.floor((x - lo) / width), 0, 9))
            disc[f] = x
        parts = []
        for i, a in enumerate(features):
            for b in features[i + 1:]:
                frame = pd.DataFrame({"xa": disc[a], "xb": disc[b]}).dropna()
                if frame.empty:
                    continue
                g = frame.groupby(["xa", "xb"]).size().reset_index(name="n")
                g["a"], g["b"] = a, b
                parts.append(g)
        if parts:
            yield pd.concat(parts, ignore_index=True)[["a", "b", "xa", "xb", "n"]]


def pair_trends(real: DataFrame, synthetic: DataFrame, sdtypes: dict[str, str]) -> DataFrame:
    """(column_a, column_b, metric, score) for every unordered pair in feature-name order."""
    from playframe.operators.stats import pairwise_correlations

    spark = real.sparkSession
    features = sorted(f for f in sdtypes if f in real.columns and f in synthetic.columns)
    numerical = [f for f in features if sdtypes[f] != "categorical"]
    rng = real.agg(*[x for f in numerical for x in (F.min(f"`{f}`").alias(f"lo_{f}"), F.max(f"`{f}`").alias(f"hi_{f}"))]
                   ).first() if numerical else None
    bins = {f: ((rng[f"lo_{f}"], rng[f"hi_{f}"]) if f in numerical and rng[f"lo_{f}"] is not None else None)
            for f in features}
    schema = "a string, b string, xa double, xb double, n long"

    def joint(df: DataFrame, side: str) -> DataFrame:
        part = df.select(*[F.col(f"`{f}`").cast("double").alias(f) for f in features]).mapInPandas(
            lambda it: _pair_counts(it, features, bins), schema)
        counts = part.groupBy("a", "b", "xa", "xb").agg(F.sum("n").alias(side))
        return counts.withColumn(side, F.col(side) / F.sum(side).over(Window.partitionBy("a", "b")))

    cont = (joint(real, "r").join(joint(synthetic, "s"), ["a", "b", "xa", "xb"], "full").fillna(0.0, ["r", "s"])
            .groupBy("a", "b").agg((1 - 0.5 * F.sum(F.abs(F.col("r") - F.col("s")))).alias("score")))
    both_numeric = {(a, b) for i, a in enumerate(numerical) for b in numerical[i + 1:]}
    corr_rows = []
    if len(numerical) >= 2:
        rr = {(r["column_b"], r["column_a"]): r["r"] for r in pairwise_correlations(real, numerical).collect()}
        rs = {(r["column_b"], r["column_a"]): r["r"] for r in pairwise_correlations(synthetic, numerical).collect()}
        for key in both_numeric:
            ra = rr.get(key, rr.get((key[1], key[0])))
            sa = rs.get(key, rs.get((key[1], key[0])))
            if ra is not None and sa is not None:
                corr_rows.append((key[0], key[1], "CorrelationSimilarity", 1 - abs(ra - sa) / 2))
    corr = spark.createDataFrame(corr_rows, "column_a string, column_b string, metric string, score double")
    numeric_pairs = spark.createDataFrame(sorted(both_numeric), "a string, b string")
    pairs_cont = cont.join(F.broadcast(numeric_pairs), ["a", "b"], "left_anti")
    return pairs_cont.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"),
                             F.lit("ContingencySimilarity").alias("metric"), "score").unionByName(corr)
