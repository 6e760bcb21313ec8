"""Season reports against reference SQL."""

from playframe.plans import reports
from tests.conftest import assert_same_rows, duckdb_rows


def test_player_season_totals_match_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        cols, rows = duckdb_rows(folder, reports.PLAYER_SEASON_TOTALS_SQL)
        assert_same_rows(reports.job_player_season_totals(spark, folder), cols, rows)
