"""Streaming ingest and linking survive restarts; column helpers."""

import os

from pyspark.sql import functions as F

from playframe.functions.columns import drop_matching, select_by_name, union_relaxed
from playframe.functions.scalars import concat_key, parse_month_day_year
from playframe.plans.feed import link_feed_to_plays
from playframe.sources.tables import read_table
from playframe.streaming.feed import read_linked, start_feed_link
from playframe.streaming.tracking import read_ingested, start_tracking_ingest
from tests.conftest import assert_same_rows


def _land_parts(df, folder, parts):
    rows = df.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i").collect()
    size = (len(rows) + parts - 1) // parts
    spark = df.sparkSession
    for p in range(parts):
        chunk = [r[:-1] for r in rows[p * size:(p + 1) * size]]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part_{p:03d}"))


def test_tracking_ingest_resumes_without_loss_or_repeat(spark, sf_tiny, tmp_path):
    tracking = read_table(spark, sf_tiny, "tracking")
    games = read_table(spark, sf_tiny, "games")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, second = tracking.randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    start_tracking_ingest(spark, landing, games, out, ckpt).awaitTermination()
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    start_tracking_ingest(spark, landing, games, out, ckpt).awaitTermination()
    start_tracking_ingest(spark, landing, games, out, ckpt).awaitTermination()  # nothing new: no repeats
    got = read_ingested(spark, out)
    weeks = games.select("gameId", "week")
    expected = tracking.join(weeks, "gameId", "left").select(*got.columns)
    assert_same_rows(got, expected.columns, [tuple(r) for r in expected.collect()])


def test_small_tracking_files_share_a_batch(spark, sf_tiny, tmp_path):
    tracking = read_table(spark, sf_tiny, "tracking").limit(600)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    tracking.repartition(6).write.parquet(landing)
    query = start_tracking_ingest(spark, landing, read_table(spark, sf_tiny, "games"), out, ckpt)
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [600]
    assert read_ingested(spark, out).count() == 600


def test_feed_stream_equals_batch_link(spark, sf_small, tmp_path):
    pbp = read_table(spark, sf_small, "pbp")
    plays = read_table(spark, sf_small, "plays")
    landing = str(tmp_path / "in")
    _land_parts(pbp, landing, 3)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ck")
    start_feed_link(spark, landing, plays, table, ckpt).awaitTermination()
    start_feed_link(spark, landing, plays, table, ckpt).awaitTermination()
    batch = link_feed_to_plays(pbp, plays)
    got = read_linked(spark, table)
    assert_same_rows(got, batch.columns, [tuple(r) for r in batch.collect()])


def test_union_relaxed_widens_and_text_wins(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1.5, "z", True)], "x double, y string, extra boolean")
    u = union_relaxed([a, b])
    assert dict(u.dtypes) == {"x": "double", "y": "string", "extra": "boolean"}
    assert sorted(u.collect(), key=str)[0].y in ("2", "z")


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, "a")], "gameId long, ANYA_X long, x_right long, name string")
    assert select_by_name(df, "Id", "ANYA").columns == ["gameId", "ANYA_X"]
    assert drop_matching(df, "^.*_right$", "name").columns == ["gameId", "ANYA_X"]
    row = spark.createDataFrame([("9/8/2030", 1, None)], "d string, q int, n int").select(
        parse_month_day_year("d").alias("d"), concat_key("q", "q").alias("k"), concat_key("q", "n").alias("kn")).first()
    assert str(row.d) == "2030-09-08" and row.k == "1-1" and row.kn is None
