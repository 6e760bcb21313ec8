"""Scalar column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_pad(col: Column | str, width: int = 2) -> Column:
    """Decimal text of ``col`` left-padded with zeros to at least ``width`` characters.

    Plain ``lpad`` truncates longer text, so the target length is the larger of
    the current length and ``width``.
    """
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def concat_key(*parts: Column | str, sep: str = "-") -> Column:
    """Join parts as text with ``sep``; null when any part is null."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def parse_month_day_year(col: Column | str) -> Column:
    """Parse ``M/D/YYYY`` text with one- or two-digit month and day; null when invalid.

    The shape is checked with a pattern, the parts are rebuilt as ISO text and
    parsed strictly, so an impossible date such as 2/30/2030 gives null instead
    of rolling over or failing the job.
    """
    text = F.col(col) if isinstance(col, str) else col
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
    iso = F.concat(
        F.regexp_extract(text, pattern, 3), F.lit("-"),
        F.lpad(F.regexp_extract(text, pattern, 1), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(text, pattern, 2), 2, "0"),
    )
    return F.when(text.rlike(pattern), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"))


def parse_iso_date(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text strictly; null when invalid."""
    text = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")


def bool_to_text(col: Column | str) -> Column:
    """Boolean as ``true`` / ``false`` text, null kept."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def guarded_ratio(numerator: Column, denominator: Column, default: float) -> Column:
    """``numerator / denominator`` when the denominator is positive, else ``default``."""
    return F.when(denominator > 0, numerator.cast("double") / denominator).otherwise(F.lit(default))


def epoch_to_utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant in epoch seconds, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
