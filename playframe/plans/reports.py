"""Season reports on players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.sources.tables import read_table

# Report columns and the player-play columns that they add up.
SEASON_SUMS = {
    "rush_attempts": "hadRushAttempt", "rushing_yards": "rushingYards", "targets": "wasTargettedReceiver",
    "receptions": "hadPassReception", "receiving_yards": "receivingYards",
}


def player_season_totals(player_play: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Per season and player: games, rushing and receiving totals, and the rank in scrimmage yards at the position.

    Plays are added up per player and game before anything is joined, so the
    joins and the ranks see season rows only.  A game that ``games`` lacks has a
    null season; a player whom ``players`` lacks has a null name and position.
    Nulls count as 0, equal yards share a rank.
    """
    per_game = player_play.groupBy("gameId", "nflId").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in SEASON_SUMS.items()])
    totals = (per_game.join(games.select("gameId", "season"), "gameId", "left").groupBy("season", "nflId")
              .agg(F.count(F.lit(1)).alias("games"), *[F.sum(name).alias(name) for name in SEASON_SUMS])
              .withColumn("scrimmage_yards", F.col("rushing_yards") + F.col("receiving_yards")))
    named = totals.join(players.select("nflId", F.trim("displayName").alias("displayName"), "position"), "nflId", "left")
    rank = F.rank().over(Window.partitionBy("season", "position").orderBy(F.col("scrimmage_yards").desc()))
    return named.select("season", "nflId", "displayName", "position", "games", *SEASON_SUMS, "scrimmage_yards",
                        rank.alias("position_rank"))


def job_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_season_totals(*[read_table(spark, data_dir, n) for n in ("player_play", "players", "games")])


# Reference SQL (DuckDB) over views named like the input tables.
PLAYER_SEASON_TOTALS_SQL = f"""WITH totals AS (
  SELECT g.season, pp.nflId, count(DISTINCT pp.gameId) AS games,
    {", ".join(f"CAST(coalesce(sum(pp.{c}), 0) AS BIGINT) AS {name}" for name, c in SEASON_SUMS.items())}
  FROM player_play pp LEFT JOIN games g USING (gameId) GROUP BY g.season, pp.nflId)
SELECT t.season, t.nflId, trim(p.displayName) AS displayName, p.position, t.games, {", ".join(f"t.{n}" for n in SEASON_SUMS)},
  t.rushing_yards + t.receiving_yards AS scrimmage_yards,
  rank() OVER (PARTITION BY t.season, p.position ORDER BY t.rushing_yards + t.receiving_yards DESC) AS position_rank
FROM totals t LEFT JOIN players p USING (nflId)"""
