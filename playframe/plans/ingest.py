"""Validated ingest of the official games and plays files, with a quarantine for bad rows.

Each job reads text-typed rows bound by column name, casts them to the
declared types, tests every row and splits the input in one pass: valid rows
go on with their declared types, invalid rows are written unchanged with a
``reason`` to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playframe.functions.scalars import parse_month_day_year
from playframe.sources import schemas
from playframe.sources.sinks import write_parquet


def _typed(df: DataFrame, ddl: str, overrides: dict[str, Column] | None = None) -> list[Column]:
    overrides = overrides or {}
    out = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        source = F.col(f"`{name}`") if name in df.columns else F.lit(None)
        out.append(overrides.get(name, source.cast(dtype)).alias(name))
    return out


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The text of the first failing check, null when every check passes."""
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def validate_games(raw: DataFrame) -> DataFrame:
    """Raw games rows with ``_reason`` (null when valid) and the typed columns prefixed ``_t_``."""
    date = parse_month_day_year(F.col("gameDate").cast("string"))
    game_id = F.col("gameId").cast("bigint")
    checks = [
        (game_id.isNull(), "gameId missing or not an integer"),
        (date.isNull(), "gameDate is not a valid month/day/year date"),
    ]
    return raw.withColumn("_reason", _first_failure(checks))


def ingest_games(raw: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Valid games with declared types and ``gameDate`` as DATE; invalid rows quarantined.

    Text is kept as it is (no trimming or re-casing).  ``raw`` holds text-typed
    (or already typed) columns named as in the games file.
    """
    checked = validate_games(raw)
    if quarantine_path:
        write_parquet(checked.where(F.col("_reason").isNotNull())
                      .select(*[F.col(c).cast("string") for c in raw.columns], F.col("_reason").alias("reason")),
                      quarantine_path)
    valid = checked.where(F.col("_reason").isNull())
    return valid.select(*_typed(valid, schemas.GAMES.replace("gameDate STRING", "gameDate DATE"),
                                {"gameDate": parse_month_day_year(F.col("gameDate").cast("string"))}))


# The latest legal game clock: a quarter lasts fifteen minutes.
CLOCK_PATTERN = r"^(0\d|1[0-5]):[0-5]\d\z"


def validate_plays(raw: DataFrame) -> DataFrame:
    """Raw plays rows with ``_reason``: null key, quarter outside 1-5, bad clock, repeated key."""
    game_id = F.col("gameId").cast("bigint")
    play_id = F.col("playId").cast("bigint")
    quarter = F.col("quarter").cast("int")
    clock = F.col("gameClock").cast("string")
    key_count = F.count(F.lit(1)).over(Window.partitionBy(game_id, play_id))
    checks = [
        (game_id.isNull() | play_id.isNull(), "gameId or playId missing"),
        (quarter.isNull() | ~quarter.between(1, 5), "quarter outside 1-5"),
        (clock.isNull() | ~clock.rlike(CLOCK_PATTERN) | (clock > F.lit("15:00")), "gameClock is not MM:SS up to 15:00"),
        (key_count > 1, "gameId, playId repeated"),
    ]
    return raw.withColumn("_reason", _first_failure(checks))


def ingest_plays(raw: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Valid plays with all 50 columns typed as declared; invalid rows quarantined with a reason.

    The repeated-key test is a count over a (game, play) window, so it needs
    one shuffle on the key and no self-join.
    """
    checked = validate_plays(raw)
    if quarantine_path:
        write_parquet(checked.where(F.col("_reason").isNotNull())
                      .select(*[F.col(c).cast("string") for c in raw.columns], F.col("_reason").alias("reason")),
                      quarantine_path)
    valid = checked.where(F.col("_reason").isNull())
    return valid.select(*_typed(valid, schemas.PLAYS))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def job_ingest_games(spark, data_dir: str) -> DataFrame:
    from playframe.session import work_path
    from playframe.sources.tables import read_table

    raw = read_table(spark, data_dir, "games")
    return ingest_games(raw, quarantine_path=work_path(spark, "games_quarantine"))


def job_ingest_plays(spark, data_dir: str) -> DataFrame:
    from playframe.session import work_path
    from playframe.sources.tables import read_table

    raw = read_table(spark, data_dir, "plays")
    return ingest_plays(raw, quarantine_path=work_path(spark, "plays_quarantine"))


INGEST_GAMES_SQL = """SELECT * REPLACE (CASE WHEN regexp_full_match(gameDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(TRY_STRPTIME(gameDate, '%m/%d/%Y') AS DATE) END AS gameDate)
FROM games
WHERE gameId IS NOT NULL
  AND regexp_full_match(gameDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND TRY_STRPTIME(gameDate, '%m/%d/%Y') IS NOT NULL"""

INGEST_PLAYS_SQL = """SELECT * EXCLUDE (key_count) FROM (
  SELECT *, count(*) OVER (PARTITION BY gameId, playId) AS key_count FROM plays)
WHERE gameId IS NOT NULL AND playId IS NOT NULL AND quarter BETWEEN 1 AND 5
  AND regexp_full_match(gameClock, '(0[0-9]|1[0-5]):[0-5][0-9]') AND gameClock <= '15:00'
  AND key_count = 1"""
