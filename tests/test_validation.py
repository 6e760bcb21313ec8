"""Dates and clocks followed by a line break are not valid."""

from pyspark.sql import functions as F

from playframe.functions.scalars import parse_month_day_year
from playframe.plans.ingest import CLOCK_PATTERN


def test_line_break_after_a_date_or_clock_is_invalid(spark):
    rows = spark.createDataFrame([("9/8/2030", "05:30"), ("9/8/2030\n", "05:30\n")], "day string, clock string")
    got = rows.select(parse_month_day_year("day").isNotNull(), F.col("clock").rlike(CLOCK_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
