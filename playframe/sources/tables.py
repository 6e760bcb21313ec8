"""Readers that bind every source to its declared schema by column name."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.sources import schemas


def table_path(directory: str, name: str) -> str:
    return os.path.join(directory, f"{name}.parquet")


def read_table(spark: SparkSession, directory: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with its declared schema.

    Parquet binds the declared columns by name; the final ``select`` fixes the
    declared order, so the rest of a plan never depends on file column order.
    Column pruning and filters still reach the scan.
    """
    ddl = ddl or schemas.TABLES[name]
    df = spark.read.schema(ddl).parquet(table_path(directory, name))
    return df.select(*schemas.column_names(ddl))


def scan_csv(spark: SparkSession, path, ddl: str, null_value: str | None = "NA",
             empty_value: str | None = None) -> DataFrame:
    """Scan header CSV files and cast each declared column, matched by header name.

    Every field is read as text first, so a file whose header lists the columns
    in another order still lands in the right columns; declared columns missing
    from a file come back null.  ``null_value`` is the file's null token.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if empty_value is not None:
        reader = reader.option("emptyValue", empty_value)
    raw = reader.csv(path)
    present = set(raw.columns)
    cols = []
    for name, dtype in _typed_fields(ddl):
        source = F.col(f"`{name}`") if name in present else F.lit(None)
        cols.append(source.cast(dtype).alias(name))
    return raw.select(*cols)


def _typed_fields(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype))
    return out


#: Types that a column of numbers can take, each holding all values of those before it.
NUMBER_TYPES = ["int", "bigint", "double"]


def _settled_types(texts: DataFrame, declared: list[tuple[str, str]]) -> dict[str, str]:
    """For each declared column the first type that holds all its texts: the declared one, a wider number, or text."""
    ladders = {}
    for name, kind in declared:
        kind = kind.lower()
        wider = NUMBER_TYPES[NUMBER_TYPES.index(kind) + 1:] if kind in NUMBER_TYPES else []
        ladders[name] = [] if kind == "string" else [kind, *wider]
    steps = [(name, kind) for name, ladder in ladders.items() for kind in ladder]
    if not steps:
        return dict.fromkeys(ladders, "string")
    lost = {k: F.col(f"`{name}`").isNotNull() & F.col(f"`{name}`").try_cast(kind).isNull() for k, (name, kind) in enumerate(steps)}
    unfit = texts.agg(*[F.count_if(lost[k]).alias(f"s{k}") for k in lost]).first()
    fits = [step for k, step in enumerate(steps) if not unfit[k]]
    return {name: next((kind for own, kind in fits if own == name), "string") for name in ladders}


def scan_weekly_files(spark: SparkSession, paths: list[str], ddl: str, null_value: str | None = "NA",
                      week_pattern: str = r"week_(\d+)") -> DataFrame:
    """The header CSV files (or folders of them) in ``paths`` as one table, with ``week`` from each path.

    Columns are bound by each file's own header, so files may list them in any
    order, leave some out or have more.  Files with equal headers are read together.
    A column has its declared type if all files' values fit it, else a wider
    number type, else text.  Empty text and ``null_value`` come back as null.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", null_value or ""))
    declared = _typed_fields(ddl)
    headers: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        headers.setdefault(tuple(reader.csv(path).columns), []).append(path)
    week = F.regexp_extract(F.col("_metadata.file_path"), week_pattern, 1).try_cast("int").alias("week")
    text = lambda name, header: (F.nullif(F.col(f"`{name}`"), F.lit("")) if name in header else F.lit(None).cast("string")).alias(name)
    parts = [reader.csv(own).select(*[text(name, header) for name, _ in declared], week) for header, own in headers.items()]
    if not parts:
        return spark.createDataFrame([], f"{ddl}, week int")
    texts = reduce(DataFrame.unionByName, parts)
    types = _settled_types(texts, declared)
    return texts.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name, _ in declared], "week")
