"""Which parametric family a numerical feature follows.

Normal, uniform, gamma (beginning at the minimum) and beta (stretched over the
range) are fitted by mean and variance and compared with the values by their
Kolmogorov-Smirnov distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.functions.distributions import beta_share, gamma_share, normal_share
from playframe.operators.ranking import running_totals

FAMILIES = ("beta", "gamma", "normal", "uniform")


@dataclass
class Moments:
    """What is known of a feature: how many values, their range, mean and population variance."""

    count: int
    low: float
    high: float
    mean: float
    variance: float

    @property
    def constant(self) -> bool:
        """Judged by the range, as rounding may leave equal values a tiny variance."""
        return self.high <= self.low or self.variance <= 0

    def shapes(self, family: str) -> tuple[float | None, float | None]:
        """The family's shape parameters, where it has any and the moments allow it."""
        if self.constant:
            return None, None
        if family == "gamma":
            return (self.mean - self.low) ** 2 / self.variance, None
        if family == "beta":
            width = self.high - self.low
            middle = (self.mean - self.low) / width
            weight = middle * (1 - middle) * width ** 2 / self.variance - 1
            if weight > 0:
                return middle * weight, (1 - middle) * weight
        return None, None

    def share(self, family: str, x: np.ndarray) -> np.ndarray | None:
        """The family's probability up to each ``x``; None where no such distribution has these moments."""
        first, second = self.shapes(family)
        if self.constant or (family == "beta" and second is None):
            return None
        if family == "normal":
            return normal_share((x - self.mean) / math.sqrt(self.variance))
        if family == "uniform":
            return np.clip((x - self.low) / (self.high - self.low), 0.0, 1.0)
        if family == "gamma":
            return gamma_share(first, (x - self.low) * (self.mean - self.low) / self.variance)
        return beta_share(first, second, (x - self.low) / (self.high - self.low))


def marginal_families(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, family, shape1, shape2, ks_distance, chosen): one row per feature and family.

    Null and NaN are no values; a feature without any has no rows.  A family that
    cannot have the feature's moments (a constant feature, or beta for two values)
    has no distance.  The nearest family is chosen, the first by name if several are.
    Equal values are counted first; running counts over sorted ranges then give
    every value its share, and each batch of values reports its largest gaps.
    """
    values = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("value")) for f in features
    ]) if features else F.expr("CAST(array() AS array<struct<feature: string, value: double>>)")).alias("v")
    ).select("v.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
    found = {r["feature"]: Moments(*r[1:]) for r in values.groupBy("feature").agg(
        F.count("value"), F.min("value"), F.max("value"), F.avg("value"), F.var_pop("value")).collect()}

    def gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feature, part in batch.groupby("feature"):
                moments = found[feature]
                upto = part["_upto_n"].to_numpy(float) / moments.count
                below = (part["_upto_n"] - part["n"]).to_numpy(float) / moments.count
                for family in FAMILIES:
                    share = moments.share(family, part["value"].to_numpy(float))
                    gap = None if share is None else float(np.maximum(np.abs(upto - share), np.abs(below - share)).max())
                    rows.append((feature, family, *moments.shapes(family), gap))
            yield pd.DataFrame(rows, columns=["feature", "family", "shape1", "shape2", "gap"]).astype(
                {"shape1": float, "shape2": float, "gap": float})

    counted = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    partial = running_totals(counted, ["feature"], "value", ["n"]).mapInPandas(
        gaps, "feature string, family string, shape1 double, shape2 double, gap double")
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    distances = partial.groupBy("feature", "family").agg(
        F.max(number("shape1")).alias("shape1"), F.max(number("shape2")).alias("shape2"),
        F.max(number("gap")).alias("ks_distance"))
    nearest = Window.partitionBy("feature").orderBy(F.col("ks_distance").asc_nulls_last(), "family")
    return distances.withColumn("chosen", F.row_number().over(nearest) == 1)
