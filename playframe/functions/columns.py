"""Schema-driven column selection and relaxed unions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_TYPES = (T.StringType, T.BooleanType)


def select_by_name(df: DataFrame, *fragments: str) -> DataFrame:
    """Keep columns whose name contains any of the fragments (case-sensitive)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if any(f in c for f in fragments)])


def categorical_columns(df: DataFrame) -> list[str]:
    """Text and boolean columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TEXT_TYPES)]


def numeric_like_columns(df: DataFrame) -> list[str]:
    """Every column that is not text or boolean (numbers, dates, timestamps)."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, TEXT_TYPES)]


def drop_matching(df: DataFrame, *names_or_patterns: str) -> DataFrame:
    """Drop columns named exactly, or matching a ``^...$`` regular expression."""
    drop = set()
    for p in names_or_patterns:
        if p.startswith("^") and p.endswith("$"):
            drop |= {c for c in df.columns if re.match(p, c)}
        else:
            drop.add(p)
    return df.drop(*[c for c in df.columns if c in drop])


_NUMERIC_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra = [i for i, t in enumerate(_NUMERIC_RANK) if isinstance(a, t)]
    rb = [i for i, t in enumerate(_NUMERIC_RANK) if isinstance(b, t)]
    if ra and rb:
        if max(ra[0], rb[0]) >= 4:  # any floating side
            return T.DoubleType()
        return _NUMERIC_RANK[max(ra[0], rb[0])]()
    return T.StringType()  # text wins over numbers and any other mismatch


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name, widening each column to a common type (text wins over
    numbers); columns missing from a frame are null there."""
    names: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = _wider(types[f.name], f.dataType)
    aligned = [df.select(*[(F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast(types[n]).alias(n)
                           for n in names]) for df in frames]
    return reduce(lambda a, b: a.unionByName(b), aligned)
