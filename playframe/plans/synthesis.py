"""Synthetic play features: fit a Gaussian copula to prepared plays, draw rows, and
score them for validity and similarity, or with the play-type model."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.learn.dataset import KEYS, assemble, build_model_table, labelled_plays, split_rows
from playframe.learn.marginals import marginal_families
from playframe.learn.synthetic import (GaussianCopula, column_shapes, diagnostic, fit_copula, long_to_wide,
                                       pair_trends)
from playframe.operators.metrics import confusion_matrix
from playframe.plans.features import column_metadata, prepared_plays
from playframe.plans.modelling import fit_play_type_logistic
from playframe.session import checkpoint_dir, work_path
from playframe.sources.sinks import write_parquet
from playframe.sources.tables import read_table

SYNTHETIC_ROWS = 5000


def with_metadata(wide: DataFrame, names: list[str], labels: DataFrame | None) -> tuple[DataFrame, list[str], dict]:
    """Prepared plays (with ``labels``, also the play-type class as a categorical 'label'), the
    feature names and their sdtypes."""
    features = list(names)
    if labels is not None:
        wide = wide.join(labels.select(*KEYS, F.col("label").cast("double")), KEYS)
    wide = wide.checkpoint()
    meta = {r["column_name"]: r["sdtype"] for r in column_metadata(wide, features).collect()}
    if labels is not None:
        features.append("label")
        meta["label"] = "categorical"
    return wide, features, meta


def real_features(spark: SparkSession, data_dir: str, with_label: bool) -> tuple[DataFrame, list[str], dict]:
    """All plays, prepared as a whole."""
    plays, labels = labelled_plays(spark, data_dir)
    wide, prepared = prepared_plays(plays)
    return with_metadata(wide, prepared.feature_names, labels if with_label else None)


def job_copula_synthetic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    real, features, meta = real_features(spark, data_dir, with_label=False)
    model = fit_copula(real, features, meta)
    return model.sample(spark, SYNTHETIC_ROWS, seed=0)


def job_marginal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parametric family nearest to each numerical feature of the prepared plays, and how near all are."""
    checkpoint_dir(spark)
    wide, prepared = prepared_plays(read_table(spark, data_dir, "plays"))
    wide, features, meta = with_metadata(wide, prepared.feature_names, None)
    return marginal_families(wide, [f for f in features if meta[f] == "numerical"])


def save_copula(model: GaussianCopula, spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(json.dumps(asdict(model)),)], "model string").write.json(path)


def load_copula(spark: SparkSession, path: str) -> GaussianCopula:
    return GaussianCopula(**json.loads(spark.read.json(path).first()["model"]))


def job_synthesize_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    real, features, meta = real_features(spark, data_dir, with_label=True)
    model = fit_copula(real, features, meta)
    save_copula(model, spark, work_path(spark, "copula_model"))
    rows_path = write_parquet(model.sample(spark, SYNTHETIC_ROWS, seed=0), work_path(spark, "synthetic_rows"))
    synthetic = long_to_wide(spark.read.parquet(rows_path), "row_id", features)
    diag = diagnostic(real, synthetic, meta).where(F.col("column_name") == "ALL").first()["validity"]
    shapes = column_shapes(real, synthetic, meta).agg(F.avg("score")).first()[0]
    trends = pair_trends(real, synthetic, meta).agg(F.avg("score")).first()[0]
    overall = (shapes + trends) / 2 if shapes is not None and trends is not None else None
    return spark.createDataFrame([("diagnostic", diag), ("column_shapes", shapes), ("column_pair_trends", trends),
                                  ("overall", overall)], "property string, score double")


def job_evaluate_on_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion of the play-type model on synthetic rows, drawn from plays prepared as the model's own rows are."""
    plays, labels = labelled_plays(spark, data_dir)
    table = build_model_table(plays, labels, split_rows(plays, labels, "holdout"))
    model = fit_play_type_logistic(table)
    real, features, meta = with_metadata(table.prepared.transform(plays, keep=KEYS), table.feature_names, labels)
    synthetic = long_to_wide(fit_copula(real, features, meta).sample(spark, SYNTHETIC_ROWS, seed=0), "row_id", features)
    rows = assemble(synthetic.withColumn("label", F.col("label").cast("int")), table.feature_names,
                    ["row_id", "label"])
    return confusion_matrix(model.transform(rows), classes=table.classes).select("label", "prediction", "share")
