"""Exports and inspection slices: CSV export, a key-ordered preview of the modelling
table and a key-ordered slice of tracking frames.

Previews and slices are top-k operations: Spark keeps only the first rows of
each partition in key order and merges them, so no full sort is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.sources import schemas
from playframe.sources.sinks import write_csv
from playframe.sources.tables import read_table


def export_csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, ddl: str) -> DataFrame:
    """Write ``df`` as a folder of header CSV files and read it back with ``ddl``."""
    from playframe.sources.sinks import read_csv

    write_csv(df, path)
    return read_csv(spark, path, ddl)


def preview_rows(table: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` rows by game, play, then next play and play type (nulls first)."""
    return table.orderBy(F.col("gameId").asc_nulls_first(), F.col("playId").asc_nulls_first(),
                         F.col("NextPlay").asc_nulls_first(), F.col("PlayType").asc_nulls_first()).limit(n)


def tracking_slice(tracking: DataFrame, offset: int = 1000, length: int = 5000) -> DataFrame:
    """Rows ``offset+1 .. offset+length`` by game, play, player (ball last), frame and time."""
    ordered = tracking.orderBy(F.col("gameId").asc_nulls_first(), F.col("playId").asc_nulls_first(),
                               F.col("nflId").asc_nulls_last(), F.col("frameId").asc_nulls_first(),
                               F.col("time").asc_nulls_first())
    return ordered.offset(offset).limit(length)


def job_export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    from playframe.session import work_path

    plays = read_table(spark, data_dir, "plays")
    return export_csv_roundtrip(spark, plays, work_path(spark, "plays_csv"), schemas.PLAYS)


def job_preview_classification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from playframe.plans.marts import CLASSIFICATION_RESULT_COLUMNS, classification_table

    names = ["plays", "pbp", "games", "weather_payloads", "venues"]
    plays, pbp, games, payloads, venues = [read_table(spark, data_dir, n) for n in names]
    table = classification_table(plays, pbp, games, payloads, venues).select(*CLASSIFICATION_RESULT_COLUMNS)
    return preview_rows(table)


def job_tracking_row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_slice(read_table(spark, data_dir, "tracking"))


EXPORT_TABLE_CSV_SQL = "SELECT * FROM plays"

TRACKING_ROW_SLICE_SQL = """SELECT * FROM tracking
ORDER BY gameId NULLS FIRST, playId NULLS FIRST, nflId NULLS LAST, frameId NULLS FIRST, time NULLS FIRST
LIMIT 5000 OFFSET 1000"""


def _preview_sql() -> str:
    from playframe.plans.marts import BUILD_CLASSIFICATION_TABLE_SQL

    return (f"SELECT * FROM ({BUILD_CLASSIFICATION_TABLE_SQL}) c\n"
            "ORDER BY gameId NULLS FIRST, playId NULLS FIRST, NextPlay NULLS FIRST, PlayType NULLS FIRST LIMIT 200")


PREVIEW_CLASSIFICATION_ROWS_SQL = _preview_sql()
