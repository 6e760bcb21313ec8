"""Feature preparation: the fitted statistics turn a raw table into model-ready numbers.

Text and boolean columns become ordinal codes (``cat__<name>``): booleans
first become ``true``/``false`` text and null text becomes ``'0'``, then each
text is replaced by its 0-based position among the column's sorted distinct
texts.  Every other column (numbers, and dates as day numbers) is kept only
if the population variance of its values exceeds a threshold; missing values
get the exact median, and the result is divided by the largest absolute
value (``num__<name>``).

Fitting makes three distributed passes (variances and ranges in one
aggregate, medians by distributed selection, texts by one distinct shuffle);
only the numbers' statistics reach the driver.  The codes of texts stay in a
written dictionary table, which transforming joins.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playframe.operators.encoding import encode_texts, fit_dictionary
from playframe.operators.stats import exact_medians

TEXT_TYPES = (T.StringType, T.BooleanType)


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, TEXT_TYPES)


def normalized_text(col: Column, fill: str) -> Column:
    """Boolean or text as text, null replaced by ``fill``."""
    return F.coalesce(col.cast("string"), F.lit(fill))


def numeric_value(col: Column, dtype: T.DataType) -> Column:
    """A numeric feature as double: dates as day numbers, NaN as null."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(col).cast("double")
    value = col.cast("double")
    return F.when(~F.isnan(value), value)


@dataclass
class PreparedFeatures:
    """Fitted preparation: which columns stay, the statistics that transform numbers, and the path
    of the dictionary table that codes texts."""

    numeric: list[str]
    medians: dict[str, float | None]
    scales: dict[str, float]
    text: list[str]
    dictionary: str
    fill_text: str = "0"
    dtypes: dict[str, str] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return [f"num__{c}" for c in self.numeric] + [f"cat__{c}" for c in self.text]

    @property
    def sorted_feature_names(self) -> list[str]:
        return sorted(self.feature_names)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Wide table: the ``keep`` columns as they are, then one column per feature.

        A text value unseen when fitting gets code -1.
        """
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        numbers = []
        for c in self.numeric:
            v = F.coalesce(numeric_value(F.col(f"`{c}`"), dtypes[c]), F.lit(self.medians[c]))
            scale = self.scales[c]
            numbers.append((v / F.lit(scale) if scale else v).cast("double").alias(f"num__{c}"))
        texts = [normalized_text(F.col(f"`{c}`"), self.fill_text).alias(f"cat__{c}") for c in self.text]
        coded = encode_texts(df.select(*[F.col(f"`{k}`") for k in keep], *numbers, *texts), self.dictionary,
                             {f"cat__{c}": c for c in self.text})
        return coded.withColumns({f"cat__{c}": F.col(f"`cat__{c}`").cast("double") for c in self.text})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> PreparedFeatures:
        return cls(**json.loads(text))


class FeaturePreparer:
    """Estimator for :class:`PreparedFeatures`.

    ``exclude`` columns (keys to carry, labels) are not features.
    """

    def __init__(self, variance_threshold: float = 0.8, fill_text: str = "0", exclude: Sequence[str] = ()):
        self.variance_threshold = variance_threshold
        self.fill_text = fill_text
        self.exclude = list(exclude)

    def fit(self, df: DataFrame) -> PreparedFeatures:
        fields = [f for f in df.schema.fields if f.name not in self.exclude]
        text = [f.name for f in fields if _is_text(f.dataType)]
        numeric = [f.name for f in fields if not _is_text(f.dataType)]
        dtypes = {f.name: f.dataType for f in fields}
        stats = df.agg(
            *[F.var_pop(numeric_value(F.col(f"`{c}`"), dtypes[c])).alias(f"_var{i}") for i, c in enumerate(numeric)],
            *[F.max(F.abs(numeric_value(F.col(f"`{c}`"), dtypes[c]))).alias(f"_abs{i}")
              for i, c in enumerate(numeric)],
        ).first() if numeric else None
        kept = [c for i, c in enumerate(numeric)
                if stats[f"_var{i}"] is not None and stats[f"_var{i}"] > self.variance_threshold]
        values = df.select(*[numeric_value(F.col(f"`{c}`"), dtypes[c]).alias(c) for c in kept])
        medians = exact_medians(values, kept) if kept else {}
        # The median lies inside the value range, so imputing cannot raise the largest magnitude.
        scales = {c: float(stats[f"_abs{numeric.index(c)}"] or 0.0) for c in kept}
        texts = df.select(*[normalized_text(F.col(f"`{c}`"), self.fill_text).alias(c) for c in text])
        return PreparedFeatures(numeric=kept, medians=medians, scales=scales, text=text,
                                dictionary=fit_dictionary(texts, text), fill_text=self.fill_text,
                                dtypes={c: dtypes[c].simpleString() for c in numeric + text})


def encode_then_filter(df: DataFrame, variance_threshold: float = 0.8, fill_text: str = "0",
                       exclude: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Code text columns first, then keep every column (codes and numbers alike) whose
    population variance exceeds the threshold; no imputation or scaling.

    Returns the wide table (``exclude`` columns first) and the kept column names.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    text = [f.name for f in fields if _is_text(f.dataType)]
    values = df.select(*[F.col(f"`{c}`") for c in exclude], *[
        (normalized_text(F.col(f"`{f.name}`"), fill_text) if f.name in text
         else numeric_value(F.col(f"`{f.name}`"), f.dataType)).alias(f.name) for f in fields])
    coded = encode_texts(values, fit_dictionary(values, text), {c: c for c in text}).withColumns(
        {c: F.col(f"`{c}`").cast("double") for c in text})
    names = [f.name for f in fields]
    variances = coded.agg(*[F.var_pop(F.col(f"`{c}`")).alias(f"_v{i}") for i, c in enumerate(names)]).first()
    kept = [c for i, c in enumerate(names)
            if variances[f"_v{i}"] is not None and variances[f"_v{i}"] > variance_threshold]
    return coded.select(*[F.col(f"`{c}`") for c in exclude], *[F.col(f"`{c}`") for c in kept]), kept


def to_long(wide: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot feature columns to (keys..., feature, value double)."""
    if not features:
        return wide.select(*keys, F.lit(None).cast("string").alias("feature"),
                           F.lit(None).cast("double").alias("value")).where(F.lit(False))
    return wide.unpivot(list(keys), list(features), "feature", "value").withColumn(
        "value", F.col("value").cast("double"))


def one_hot_levels(wide: DataFrame, features: Sequence[str]) -> dict[str, list[int]]:
    """The codes that each ``cat__`` feature has in the table, in order, from one distinct pass."""
    cats = [f for f in features if f.startswith("cat__")]
    codes: dict[str, list[int]] = {c: [] for c in cats}
    if cats:
        levels = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("f"), F.col(f"`{c}`").cast("int").alias("v")) for c in cats
        ])).alias("s")).select("s.*").where(F.col("v").isNotNull()).distinct()
        for row in levels.orderBy("f", "v").toLocalIterator():
            codes[row["f"]].append(row["v"])
    return codes


def one_hot_matrix(x: np.ndarray, features: Sequence[str], levels: dict[str, list[int]]) -> np.ndarray:
    """The values of :func:`one_hot_columns` for rows x ``features``, made where they are used."""
    return np.concatenate([x[:, [k]] == np.array(levels[f], dtype=float) if f in levels else x[:, [k]]
                           for k, f in enumerate(features)], axis=1, dtype=float)


def one_hot_columns(wide: DataFrame, features: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Replace each ``cat__`` feature by one 0/1 indicator per code seen in the table
    (``cat__X_<code>``); numeric features pass through."""
    codes = one_hot_levels(wide, features)
    cols, names = [], []
    for f in features:
        if f in codes:
            for code in codes[f]:
                name = f"{f}_{code}"
                cols.append(F.when(F.col(f"`{f}`").cast("int") == code, 1.0).otherwise(0.0).alias(name))
                names.append(name)
        else:
            cols.append(F.col(f"`{f}`").alias(f))
            names.append(f)
    return cols, names
