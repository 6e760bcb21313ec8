"""Feed linking, running ANY/A and next-play labels."""

import pytest
from pyspark.sql import functions as F

from playframe.plans import feed
from playframe.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows

# Invented feed rows: two games, with one row of each kind that must not link.
FEED_ROWS = [
    (1, 1, 14, 55, "AAA", "BBB", "RUSH", 4, 0, 0, 0, 0, 10), (1, 1, 14, 5, "AAA", "BBB", "PASS", 12, 1, 0, 0, 0, 20),
    (1, 1, 13, 30, "AAA", "BBB", "SACK", -7, 0, 1, 0, 0, 30), (1, 1, 9, 7, "AAA", "BBB", "PASS", -2, 1, 0, 0, 0, 40),
    (1, 1, 8, 0, "BBB", "AAA", "PASS", 0, 1, 0, 0, 1, 50), (1, 2, 7, 0, "AAA", "BBB", "RUSH", 3, 0, 0, 1, 0, 60),
    (1, 2, 5, 0, "BBB", "AAA", "PASS", 30, 1, 0, 1, 0, 70), (2, 1, 15, 0, "CCC", "DDD", "PASS", 0, 1, 0, 0, 0, 10),
    (2, 1, 14, 0, "CCC", "DDD", "PASS", 8, 1, 0, 0, 0, 20),
]
FEED_DDL = ("GameId long, Quarter int, Minute int, Second int, OffenseTeam string, DefenseTeam string, "
            "PlayType string, Yards int, IsPass int, IsSack int, IsTouchdown int, IsInterception int")
EXPECTED = {  # (game, play): (pass yards global, sack yards global, ANYA global, ANYA team, NextPlay)
    (1, 10): (0, 0, 6.0, 6.0, "PASS"), (1, 20): (12, 0, 12.0, 12.0, "SACK"), (1, 30): (12, 7, 2.5, 2.5, "PASS"),
    (1, 40): (12, 7, 1.666667, 1.666667, "PASS"), (1, 50): (12, 7, -40.0, -45.0, "RUSH"),
    (1, 60): (12, 7, 8.333333, 8.333333, "PASS"), (1, 70): (30, 7, -1.0, 2.5, None),
    (2, 10): (30, 7, 23.0, 0.0, "PASS"), (2, 20): (8, 7, 0.5, 4.0, None),
}


@pytest.fixture(scope="module")
def golden(spark):
    extra = [(1, 1, 3, 0, "AAA", "BBB", "KICK OFF", 0, 0, 0, 0, 0), (1, 1, 3, 1, "AAA", "BBB", None, 0, 0, 0, 0, 0),
             (1, 1, None, 1, "AAA", "BBB", "RUSH", 0, 0, 0, 0, 0), (1, 1, 1, 1, "AAA", "BBB", "RUSH", 0, 0, 0, 0, 0)]
    pbp = spark.createDataFrame([r[:12] for r in FEED_ROWS] + extra, FEED_DDL)
    plays = spark.createDataFrame([(r[0], r[12], r[1], f"{r[2]:02d}:{r[3]:02d}") for r in FEED_ROWS]
                                  + [(1, 99, 1, "03:00")], "gameId long, playId long, quarter int, gameClock string")
    return pbp, plays


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_anya_golden_both_carries(spark, golden, rows_per_bucket):
    pbp, plays = golden
    linked = feed.link_feed_to_plays(pbp, plays)
    glob = {(r.GameId, r.playId): r for r in
            feed.with_running_anya(linked, "global", rows_per_bucket=rows_per_bucket).collect()}
    team = {(r.GameId, r.playId): r for r in feed.with_running_anya(linked, "team").collect()}
    assert set(glob) == set(EXPECTED)
    for key, (py, sy, anya, anya_team, nxt) in EXPECTED.items():
        g = glob[key]
        assert (g.ANYA_PASSING_YARDS, g.ANYA_SACK_YARDS, g.NextPlay) == (py, sy, nxt)
        assert g.ANYA == pytest.approx(anya, abs=1e-6)
        assert team[key].ANYA == pytest.approx(anya_team, abs=1e-6)


def test_shared_clock_multiplies_rows(spark):
    pbp = spark.createDataFrame([(1, 1, 10, 0, "A", "B", "RUSH", 1, 0, 0, 0, 0)] * 2, FEED_DDL)
    plays = spark.createDataFrame([(1, 5, 1, "10:00"), (1, 6, 1, "10:00")],
                                  "gameId long, playId long, quarter int, gameClock string")
    assert feed.link_feed_to_plays(pbp, plays).count() == 4


def test_zero_pad_never_truncates(spark):
    from playframe.functions.scalars import zero_pad

    row = spark.createDataFrame([(100, 5, -5)], "a int, b int, c int").select(
        zero_pad("a").alias("a"), zero_pad("b").alias("b"), zero_pad("c").alias("c")).first()
    assert (row.a, row.b, row.c) == ("100", "05", "-5")


ORACLES = [
    ("link_feed_to_plays", feed.job_link_feed_to_plays, feed.LINK_FEED_TO_PLAYS_SQL),
    ("running_anya", feed.job_running_anya, feed.RUNNING_ANYA_SQL),
    ("running_anya_team_carry", feed.job_running_anya_team_carry, feed.RUNNING_ANYA_TEAM_CARRY_SQL),
    ("feed_link_audit", feed.job_feed_link_audit, feed.FEED_LINK_AUDIT_SQL),
    ("play_type_labels", feed.job_play_type_labels, feed.PLAY_TYPE_LABELS_SQL),
    ("anya_median", feed.job_anya_median, feed.ANYA_MEDIAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_feed_jobs_match_reference_sql(spark, sf_small, odd_dir, name, job, sql):
    for folder in (sf_small, odd_dir):
        cols, rows = duckdb_rows(folder, sql)
        assert_same_rows(job(spark, folder), cols, rows)


def test_approx_median_rank_bound(spark, sf_small):
    anya = feed.running_anya(read_table(spark, sf_small, "pbp"), read_table(spark, sf_small, "plays"))
    row = feed.job_anya_median_approx(spark, sf_small).first()
    values = sorted(r.ANYA for r in anya.where(F.col("ANYA").isNotNull()).collect())
    assert row.n == len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == row.anya_median]
    assert any(abs(r - row.n / 2) <= 0.01 * row.n + 1 for r in ranks)


def test_ordinal_ties_pair_one_to_one(spark):
    pbp = spark.createDataFrame([(1, 1, 10, 0, "A", "B", "RUSH", 1, 0, 0, 0, 0),
                                 (1, 1, 10, 0, "A", "B", "PASS", 5, 1, 0, 0, 0)], FEED_DDL)
    plays = spark.createDataFrame([(1, 5, 1, "10:00"), (1, 6, 1, "10:00")],
                                  "gameId long, playId long, quarter int, gameClock string")
    linked = feed.link_feed_to_plays(pbp, plays, ties="ordinal").collect()
    assert len(linked) == 2 and sorted(r.playId for r in linked) == [5, 6]


def test_weekly_csv_scan_takes_week_from_file_name(spark, tmp_path):
    from playframe.sources.tables import scan_weekly_files

    paths = []
    for week in (1, 2):
        path = tmp_path / f"tracking_week_{week}.csv"
        path.write_text("frameId,gameId\n1,10\n2,NA\n")
        paths.append(str(path))
    df = scan_weekly_files(spark, paths, "gameId BIGINT, frameId INT")
    rows = sorted((r.week, r.frameId, r.gameId) for r in df.collect())
    assert rows == [(1, 1, 10), (1, 2, None), (2, 1, 10), (2, 2, None)]


def test_exact_ranks_with_narrow_bands(spark):
    from playframe.operators.stats import exact_rank_values

    frame = spark.range(3000).select((F.col("id") * 7919 % 3001).cast("double").alias("x"))
    values = sorted(k * 7919 % 3001 for k in range(3000))
    found = exact_rank_values(frame, {"x": [1, 1500, 1501, 3000]}, accuracy=20, max_band=10)
    assert found["x"] == [values[0], values[1499], values[1500], values[2999]]


def test_weekly_files_settle_columns_and_types(spark, tmp_path):
    from playframe.sources.tables import scan_weekly_files

    files = {"week_3.csv": 'gameId,jersey,yards,note\n1,12,3,"a ""b""\nc"\n2,NA,4,\n',
             "week_12.csv": "note,extra,jersey,gameId,yards\n é ,x,#7,30000000000,2.5\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    paths = [str(tmp_path / name) for name in files]
    df = scan_weekly_files(spark, paths, "gameId INT, jersey INT, yards INT, note STRING, lost DATE")
    assert dict(df.dtypes) == {"gameId": "bigint", "jersey": "string", "yards": "double", "note": "string", "lost": "date",
                               "week": "int"}
    assert sorted(map(tuple, df.collect())) == [(1, "12", 3.0, 'a "b"\nc', None, 3), (2, None, 4.0, None, None, 3),
                                                (30000000000, "#7", 2.5, " é ", None, 12)]
    assert dict(scan_weekly_files(spark, paths[:1], "gameId INT, jersey INT").dtypes)["jersey"] == "int"
    assert scan_weekly_files(spark, [], "gameId INT").columns == ["gameId", "week"]


def test_game_totals_with_a_repeated_sack(spark, sf_small):
    """Both copies of a sack share play, attempts and scores; the later one holds the game's total."""
    pbp, plays = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("pbp", "plays"))
    last = feed.with_running_anya(feed.link_feed_to_plays(pbp, plays), "team").where("IsSack = 1").orderBy(
        "GameId", "playId").first()
    sack = pbp.where((pbp.GameId == last.GameId) & (pbp.Quarter == last.Quarter) & (pbp.Minute == last.Minute)
                     & (pbp.Second == last.Second))
    upto = plays.where((plays.gameId == last.GameId) & (plays.playId <= last.playId))
    rows = pbp.union(sack).union(sack)
    totals = feed.team_game_anya(rows, upto).where(f"OffenseTeam = '{last.OffenseTeam}'").first()
    running = feed.running_anya(rows, upto, "team").where(f"OffenseTeam = '{last.OffenseTeam}'")
    deepest = running.orderBy("playId", "ANYA_SACKS", ascending=False).first()
    assert totals.ANYA == deepest.ANYA
