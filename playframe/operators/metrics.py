"""Evaluation of scored tables: rows with a true ``label``, a ``prediction`` and a
``probability`` array indexed by class.

Every metric is an aggregate; ROC areas use rank sums over per-score counts,
so no row is compared with every other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.operators.ranking import _bucket_count, prefix_totals, range_bucket

LOG_LOSS_EPS = 1e-15


def accuracy_by(df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """(by..., n, accuracy): share of rows with prediction equal to label."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def balanced_accuracy_by(df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """(by..., balanced_accuracy): unweighted mean over present labels of their recall."""
    recall = df.groupBy(*by, "label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r"))
    return recall.groupBy(*by).agg(F.avg("r").alias("balanced_accuracy"))


def confusion_matrix(df: DataFrame, classes: Sequence[int] | None = None) -> DataFrame:
    """(label, prediction, count, share): every present label against every class, zero cells
    included; share = count / rows with that label.  ``classes`` defaults to the labels and
    predictions present."""
    counts = df.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    labels = df.groupBy("label").agg(F.count(F.lit(1)).alias("_total"))
    if classes is None:
        seen = df.select(F.col("label").alias("c")).union(df.select(F.col("prediction").alias("c"))).distinct()
        class_list = sorted(r["c"] for r in seen.collect() if r["c"] is not None)
    else:
        class_list = list(classes)
    grid = labels.select("label", "_total", F.explode(F.array(*[F.lit(int(c)) for c in class_list])).alias("prediction"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select(F.col("label").cast("int"), F.col("prediction").cast("int"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce("count", F.lit(0)) / F.col("_total")).alias("share")))


def log_loss_by(df: DataFrame, by: Sequence[str] = ("split",), eps: float = LOG_LOSS_EPS) -> DataFrame:
    """(by..., log_loss): mean of -ln(p[label]) with p clipped to [eps, 1 - eps]."""
    p = F.element_at(F.col("probability"), F.col("label") + 1)
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return df.groupBy(*by).agg(F.avg(-F.log(clipped)).alias("log_loss"))


def roc_auc(df: DataFrame, n_classes: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(class_name, auc): one-vs-rest ROC area per class with 'macro' and 'micro' averages.

    The area is the chance that a positive row outscores a negative one (ties
    count one half).  Scores are counted per (class, score); the negatives
    below each score come from bucketed prefix sums over that table.
    """
    pairs = df.select(F.col("label"), F.posexplode(F.col("probability")).alias("k", "score")) \
        .where(F.col("k") < n_classes)
    per_class = pairs.select(F.col("k").cast("string").alias("g"), "score",
                             (F.col("label") == F.col("k")).cast("long").alias("pos"))
    pooled = per_class.select(F.lit("micro").alias("g"), "score", "pos")
    scored = per_class.unionByName(pooled)
    counts = scored.groupBy("g", "score").agg(F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("q"))
    buckets = _bucket_count(counts, ["g"], rows_per_bucket)
    totals = prefix_totals(counts, ["g"], "score", ["q"], range_bucket(counts, "score", buckets))
    area = totals.groupBy("g").agg(
        F.sum(F.col("p") * (F.col("_before_q") + 0.5 * F.col("q"))).alias("_num"),
        F.sum("p").alias("_P"), F.sum("q").alias("_N"))
    valid = area.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        F.col("g").alias("class_name"), (F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"))
    macro = valid.where(F.col("class_name") != "micro").agg(F.avg("auc").alias("auc")).select(
        F.lit("macro").alias("class_name"), "auc").where(F.col("auc").isNotNull())
    return valid.unionByName(macro)


def argmax_prediction(probability: str = "probability"):
    """Index of the largest entry, ties to the smaller index."""
    p = F.col(probability)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")
