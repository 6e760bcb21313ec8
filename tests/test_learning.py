"""Preparation, metrics, splits, ranks, classifiers, k-means, kNN and the copula."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql import functions as F
from playframe.learn.dataset import assemble
from playframe.learn.prepare import FeaturePreparer, one_hot_columns, one_hot_levels, one_hot_matrix
from playframe.learn.synthetic import column_shapes, diagnostic, fit_copula, long_to_wide
from playframe.operators import metrics, stats
from playframe.operators.ranking import exact_rank, hash_bucket, uniform_hash
from playframe.operators.splits import holdout_split, stratified_folds, stratified_split


def test_preparation_golden(spark):
    df = spark.createDataFrame(
        [(-8, 0, 0.0, 7, "RUSH", True), (2, 1, 0.0, 7, "PASS", False), (None, 0, 1.0, 7, None, None),
         (4, 1, 1.0, 7, "RUSH", False), (6, 1, 2.25, 7, "SACK", True)],
        "yards int, flag int, near double, const int, kind string, tipped boolean")
    prepared = FeaturePreparer().fit(df)
    assert prepared.numeric == ["yards"] and prepared.medians["yards"] == 3.0
    rows = prepared.transform(df).collect()
    assert [r["num__yards"] for r in rows] == [-1.0, 0.25, 0.375, 0.5, 0.75]
    assert [r["cat__kind"] for r in rows] == [2, 1, 0, 2, 3]
    assert [r["cat__tipped"] for r in rows] == [2, 1, 0, 1, 2]


METRIC_ROWS = [(0, [0.7, 0.2, 0.1], 0), (0, [0.5, 0.3, 0.2], 0), (0, [0.3, 0.6, 0.1], 1),
               (1, [0.2, 0.6, 0.2], 1), (1, [0.5, 0.4, 0.1], 0), (2, [0.1, 0.2, 0.7], 2)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("test", l, p, q) for l, p, q in METRIC_ROWS],
                                 "split string, label int, probability array<double>, prediction int")


def test_metric_goldens(spark, scored):
    assert metrics.accuracy_by(scored).first().accuracy == pytest.approx(0.666667, abs=1e-6)
    assert metrics.balanced_accuracy_by(scored).first().balanced_accuracy == pytest.approx(0.722222, abs=1e-6)
    assert metrics.log_loss_by(scored).first().log_loss == pytest.approx(0.672931, abs=1e-6)
    auc = {r.class_name: r.auc for r in metrics.roc_auc(scored, 3).collect()}
    assert auc == pytest.approx({"0": 0.833333, "1": 0.8125, "2": 1.0, "macro": 0.881944, "micro": 0.909722}, abs=1e-6)
    cm = {(r.label, r.prediction): r.share for r in metrics.confusion_matrix(scored, classes=[0, 1, 2]).collect()}
    assert cm[(0, 0)] == pytest.approx(2 / 3) and cm[(1, 0)] == 0.5 and cm[(2, 2)] == 1.0 and cm[(2, 0)] == 0.0
    mi = stats.mutual_information(scored.select("label", "prediction"), ["label"]).first()
    assert mi.mutual_information == pytest.approx(0.462098, abs=1e-6)


def test_roc_bucketed_equals_single(spark, scored):
    one = {r.class_name: r.auc for r in metrics.roc_auc(scored, 3).collect()}
    many = {r.class_name: r.auc for r in metrics.roc_auc(scored, 3, rows_per_bucket=1).collect()}
    assert one == pytest.approx(many)


def test_exact_quantiles_with_narrowing(spark):
    random.seed(3)
    vals = [random.randint(-50, 50) for _ in range(3001)] + [None] * 5
    fl = [random.random() for _ in range(3000)]
    df = spark.createDataFrame([(a, fl[i] if i < 3000 else None) for i, a in enumerate(vals)], "a int, b double")
    med = stats.exact_medians(df, ["a", "b"], max_band=40, accuracy=100)
    assert med["a"] == statistics.median([v for v in vals if v is not None])
    assert med["b"] == pytest.approx(statistics.median(fl))


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    z = [None if i % 7 == 0 else float(v) for i, v in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame([(float(a) + 1e9, float(b), c) for a, b, c in zip(x, y, z)], "x double, y double, z double")
    got = {(r.column_a, r.column_b): r.r for r in stats.pairwise_correlations(df).collect()}
    assert got[("y", "x")] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    keep = [i for i in range(200) if z[i] is not None]
    assert got[("z", "y")] == pytest.approx(np.corrcoef(y[keep], [z[i] for i in keep])[0, 1], abs=1e-9)


def test_exact_rank_bucketed_matches_window(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 3).alias("g"), uniform_hash(7, "id").alias("u"))
    ranked = exact_rank(df, ["g"], ["u", "id"], hash_bucket(F.col("u"), 16))
    w = Window.partitionBy("g").orderBy("u", "id")
    expected = df.withColumn("_rank", (F.row_number().over(w) - 1).cast("bigint"))
    assert sorted(ranked.select("id", "_rank").collect()) == sorted(expected.select("id", "_rank").collect())


def test_splits_counts_and_partition_invariance(spark):
    df = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    a = holdout_split(df, ["k"], 0.2, 42, rows_per_bucket=100)
    b = holdout_split(df.repartition(5), ["k"], 0.2, 42)
    assert a.where("split = 'test'").count() == 400
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())
    c = holdout_split(df, ["k"], 0.2, 43)
    assert sorted(c.collect()) != sorted(a.collect())
    s = stratified_split(df, ["k"], "label", 0.25, 42, validation_share=0.25)
    counts = {(r.label, r.split): r["count"] for r in s.groupBy("label", "split").count().collect()}
    total_first_test = sum(v for (lab, sp), v in counts.items() if sp != "train")
    assert total_first_test == math.ceil(0.25 * 2000)
    for lab, c_all in ((0, 2000 - 286), (1, 286)):
        t = counts.get((lab, "test"), 0) + counts.get((lab, "validation"), 0)
        assert abs(t - 0.25 * c_all) <= 1
        assert abs(counts.get((lab, "validation"), 0) - 0.25 * t) <= 1


def test_stratified_folds_block_sizes(spark):
    df = spark.range(23).select(F.col("id").alias("k"), (F.col("id") % 2).alias("label"))
    folds = stratified_folds(df, "label", ["k"], k=5)
    sizes = {(r.label, r.fold): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    assert [sizes[(0, f)] for f in range(5)] == [3, 3, 2, 2, 2]
    first = [r.k for r in folds.where("label = 0 AND fold = 0").orderBy("k").collect()]
    assert first == [0, 2, 4]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        label = i % 3
        centre = np.array([label * 3.0, -label * 2.0, 0.0])
        x = centre + rng.normal(size=3)
        rows.append((i, label, [float(v) for v in x]))
    df = spark.createDataFrame(rows, "k long, label int, x array<double>")
    return df.select("k", "label", array_to_vector("x").alias("features"), F.col("x").alias("_v"))


def test_copula_validity_and_correlation(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=800)
    y = 0.8 * x + 0.6 * rng.normal(size=800)
    cat = (x > 0).astype(int) + (rng.random(800) < 0.2)
    real = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, cat)], "x double, y double, c double")
    meta = {"x": "numerical", "y": "numerical", "c": "categorical"}
    model = fit_copula(real, ["x", "y", "c"], meta)
    syn = long_to_wide(model.sample(spark, 3000, seed=0), "row_id", ["x", "y", "c"])
    assert syn.count() == 3000
    again = long_to_wide(model.sample(spark, 3000, seed=0), "row_id", ["x", "y", "c"])
    assert sorted(syn.collect()) == sorted(again.collect())
    diag = {r.column_name: r.validity for r in diagnostic(real, syn, meta).collect()}
    assert diag["ALL"] == 1.0
    shapes = {r.column_name: r.score for r in column_shapes(real, syn, meta).collect()}
    assert min(shapes.values()) >= 0.95
    r_syn = syn.stat.corr("x", "y")
    assert abs(r_syn - np.corrcoef(x, y)[0, 1]) < 0.15


def log_loss(rows, classes=3):
    return -np.mean([math.log(min(max(r.probability[r.label], 1e-15), 1 - 1e-15)) for r in rows])


@pytest.fixture(scope="module")
def folds(spark, planted):
    """Three models on the same rows, each without another third of the rows."""
    part = lambda learns: F.array(*[F.when((F.expr("k div 3 % 3") != f) == learns, F.col("label")).otherwise(-1) for f in range(3)])
    return planted.withColumns({"learn": part(True), "score": part(False)})


def test_validation_rows_are_not_trained_on(spark):
    df = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    validation = stratified_split(df, ["k"], "label", 0.25, 42, validation_share=0.25).where("split = 'validation'")
    train = holdout_split(df, ["k"], 0.2, 42).where("split = 'train'")
    assert validation.join(train, "k").count() <= 0.02 * validation.count()


def test_one_hot_matrix_matches_columns(spark):
    wide = spark.createDataFrame([(0.5, 2.0, 0.0), (-1.0, 0.0, 0.0), (0.0, 7.0, 1.0)], "num__a double, cat__b double, cat__c double")
    names = ["cat__b", "num__a", "cat__c"]
    columns, _ = one_hot_columns(wide, names)
    x = np.array([list(r) for r in wide.select(*names).collect()])
    assert one_hot_matrix(x, names, one_hot_levels(wide, names)).tolist() == [list(r) for r in wide.select(*columns).collect()]
