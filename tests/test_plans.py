"""Plan shape: ETL stays in the JVM, fact tables never pass through a single partition,
and the ANY/A windows share one exchange on the game."""

import pytest

from playframe.plans import feed
from playframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_anya_windows_share_one_game_exchange(no_aqe, sf_small):
    pbp, plays = read_table(no_aqe, sf_small, "pbp"), read_table(no_aqe, sf_small, "plays")
    plan = _plan(feed.with_running_anya(feed.link_feed_to_plays(pbp, plays), "team"))
    assert plan.count("Exchange hashpartitioning(GameId") == 1
    assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_scan_prunes_columns(no_aqe, sf_small):
    plan = _plan(read_table(no_aqe, sf_small, "tracking").select("gameId", "x").where("x > 10"))
    assert "ReadSchema: struct<gameId:bigint,x:double>" in plan
