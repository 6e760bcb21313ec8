"""Dictionaries of text codes, and the preparation jobs that join them, against plain versions."""

import pytest
from pyspark.sql import functions as F

from playframe.operators.encoding import encode_texts, fit_dictionary
from playframe.plans import features
from tests.conftest import assert_same_rows, duckdb_rows

JOBS = [
    (features.job_prepare_features, features.PREPARE_FEATURES_SQL),
    (features.job_prepare_features_encode_first, features.PREPARE_FEATURES_ENCODE_FIRST_SQL),
    (features.job_one_hot_features, features.ONE_HOT_FEATURES_SQL),
    (features.job_stratified_folds, features.STRATIFIED_FOLDS_SQL),
    (features.job_detect_column_metadata, features.DETECT_COLUMN_METADATA_SQL),
]


def test_codes_are_positions_among_sorted_texts(spark):
    rows = spark.range(0, 5000, 1, 7).select(
        "id", F.when(F.col("id") % 10 != 0, F.concat(F.lit("k"), F.col("id") % 3001)).alias("many"),
        F.element_at(F.array(*[F.lit(x) for x in ("b", "é", "", "B")]), (F.col("id") % 4 + 1).cast("int")).alias("a few"))
    path = fit_dictionary(rows, ["many", "a few"])
    assert spark.read.parquet(path).select("column").distinct().count() == 2
    got = {r["id"]: r for r in encode_texts(rows, path, {"many": "many", "a few": "a few"}).collect()}
    source = rows.collect()
    for name in ("many", "a few"):
        texts = sorted({r[name] for r in source if r[name] is not None}, key=lambda t: t.encode())
        places = {t: i for i, t in enumerate(texts)} | {None: None}
        assert all(got[r["id"]][name] == places[r[name]] for r in source)


def test_unknown_texts_and_empty_tables(spark):
    known = spark.createDataFrame([("x",), ("y",), (None,)], "t string")
    path = fit_dictionary(known, ["t"])
    new = spark.createDataFrame([(1, "y"), (2, "z"), (3, None)], "code int, text string")
    assert [tuple(r) for r in encode_texts(new, path, {"text": "t"}).orderBy("code").collect()] == [(1, 1), (2, -1), (3, None)]
    for empty in (fit_dictionary(known.limit(0), ["t"]), fit_dictionary(known, [])):
        assert [r.t for r in encode_texts(known, empty, {"t": "t"}).collect()] == [-1, -1, None]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_preparation_jobs_match_reference_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        cols, rows = duckdb_rows(folder, sql)
        assert_same_rows(job(spark, folder), cols, rows)
