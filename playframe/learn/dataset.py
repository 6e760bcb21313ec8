"""The play-type modelling table: labels, splits and prepared feature vectors.

Labels come from the linked feed (:func:`play_type_labels`), rows are split
reproducibly, the preparation is fitted on training rows only, and every
row gets a dense feature vector in feature-name order.  The table is
checkpointed to the shared folder because many fits read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.learn.prepare import FeaturePreparer, PreparedFeatures
from playframe.operators.splits import holdout_split, stratified_split
from playframe.plans.feed import link_feed_to_plays, play_type_labels
from playframe.session import checkpoint_dir
from playframe.sources.tables import read_table

KEYS = ["gameId", "playId"]


@dataclass
class ModelTable:
    """Rows (keys, label, split, features) plus what produced them."""

    rows: DataFrame
    feature_names: list[str]
    prepared: PreparedFeatures
    classes: list[int]


def assemble(wide: DataFrame, features: list[str], keep: list[str], out: str = "features") -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep")
    return assembler.transform(wide).select(*keep, out)


def split_rows(plays: DataFrame, labels: DataFrame, kind: str, seed: int = 42) -> DataFrame:
    """(gameId, playId, split) for ``kind`` in holdout, stratified, three_way."""
    keyed = labels.select(*KEYS, "label")
    if kind == "holdout":
        return holdout_split(keyed.select(*KEYS), KEYS, 0.2, seed)
    if kind == "stratified":
        return stratified_split(keyed, KEYS, "label", 0.25, seed).select(*KEYS, "split")
    if kind == "three_way":
        return stratified_split(keyed, KEYS, "label", 0.25, seed, validation_share=0.25).select(*KEYS, "split")
    raise ValueError(kind)


def build_model_table(plays: DataFrame, labels: DataFrame, splits: DataFrame, train_splits=("train",),
                      checkpoint: bool = True) -> ModelTable:
    """Fit preparation on the training rows, transform every row and attach label and split.

    ``labels`` holds (gameId, playId, label); ``splits`` holds (gameId, playId, split).
    """
    features_in = plays.drop("playDescription")
    with_split = features_in.join(splits, KEYS, "inner")
    train = with_split.where(F.col("split").isin(list(train_splits))).drop("split")
    prepared = FeaturePreparer().fit(train)
    names = prepared.sorted_feature_names
    wide = prepared.transform(with_split, keep=[*KEYS, "split"])
    rows = assemble(wide.join(labels.select(*KEYS, "label"), KEYS, "inner"), names, [*KEYS, "label", "split"])
    if checkpoint:
        checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
    classes = sorted(r["label"] for r in rows.where(F.col("split").isin(list(train_splits)))
                     .select("label").distinct().collect())
    return ModelTable(rows, names, prepared, classes)


def labelled_plays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The plays and their play-type labels; the labels are written once, as many steps read them."""
    plays = read_table(spark, data_dir, "plays")
    pbp = read_table(spark, data_dir, "pbp")
    checkpoint_dir(spark)
    return plays, play_type_labels(plays, link_feed_to_plays(pbp, plays)).checkpoint()


def play_type_table(spark: SparkSession, data_dir: str, split: str = "holdout") -> ModelTable:
    plays, labels = labelled_plays(spark, data_dir)
    return build_model_table(plays, labels, split_rows(plays, labels, split))
