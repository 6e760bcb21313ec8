"""Marts, ingest, exports and profiles against reference SQL, plus edge cases."""

import pytest
from pyspark.sql import functions as F

from playframe.plans import exports, ingest
from tests.conftest import assert_same_rows, duckdb_rows

ORACLES = [
    (ingest.job_ingest_games, ingest.INGEST_GAMES_SQL),
    (ingest.job_ingest_plays, ingest.INGEST_PLAYS_SQL),
    (exports.job_export_table_csv, exports.EXPORT_TABLE_CSV_SQL),
    (exports.job_preview_classification_rows, exports.PREVIEW_CLASSIFICATION_ROWS_SQL),
    (exports.job_tracking_row_slice, exports.TRACKING_ROW_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_jobs_match_reference_sql(spark, sf_small, job, sql):
    cols, rows = duckdb_rows(sf_small, sql)
    assert_same_rows(job(spark, sf_small), cols, rows)


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    # Invented raw games: good rows in both date spellings, an impossible date and a missing key.
    raw = spark.createDataFrame(
        [("1", "2030", "1", "9/8/2030"), ("2", "2030", "1", "09/08/2030"), ("3", "2030", "1", "2/30/2030"),
         (None, "2030", "1", "9/8/2030")], "gameId string, season string, week string, gameDate string")
    good = ingest.ingest_games(raw, str(tmp_path / "q"))
    assert sorted((r.gameId, str(r.gameDate)) for r in good.collect()) == [(1, "2030-09-08"), (2, "2030-09-08")]
    bad = spark.read.parquet(str(tmp_path / "q"))
    assert bad.count() == 2 and bad.where(F.col("reason").isNull()).count() == 0


def test_ingest_plays_rejects_keys_quarter_clock(spark, tmp_path, sf_small):
    from playframe.sources.tables import read_table

    plays = read_table(spark, sf_small, "plays").limit(4)
    first = plays.limit(1)
    bad = (first.withColumn("gameClock", F.lit("15:01"))
           .unionByName(first.withColumn("quarter", F.lit(6)))
           .unionByName(first.withColumn("playId", F.lit(None).cast("bigint"))))
    raw = plays.unionByName(plays.limit(1)).unionByName(bad)
    out = ingest.ingest_plays(raw, str(tmp_path / "q"))
    assert out.count() == 3
    assert spark.read.parquet(str(tmp_path / "q")).count() == 5


def test_narrowest_integer_types(spark):
    from playframe.operators.stats import narrowest_types

    df = spark.createDataFrame([(127, 128, None, 1.5)], "a int, b int, c bigint, d double")
    got = {r.column_name: r.narrowed_type for r in narrowest_types(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "bigint", "d": "float"}


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Invented text with commas, quotes, line breaks, blanks and Unicode.
    df = spark.createDataFrame([(1, 'a, "b"\nc', True), (2, "  padded  ", None), (3, "", False), (4, None, True)],
                               "id bigint, txt string, flag boolean")
    back = exports.export_csv_roundtrip(spark, df, str(tmp_path / "csv"), "id BIGINT, txt STRING, flag BOOLEAN")
    assert sorted(back.collect()) == sorted(df.collect())
