"""Ordinal codes for text columns, from a dictionary kept as a table.

The dictionary holds one row per column and distinct text.  It is sorted,
numbered and joined by Spark, so a column may have any number of texts: small
dictionaries are broadcast by Spark's own size check, large ones shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.session import work_path

# A row's number within its partition fills the lower bits of monotonically_increasing_id().
PARTITION_SHIFT = 33


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> str:
    """Write the table (column, text, code) for ``columns`` and return its path.

    ``code`` is the 0-based position of the text among the column's sorted
    distinct non-null texts (binary order).  The pairs are sorted by ranges of
    (column, text); a count for every column and range turns positions within a
    range into positions within the column, so no column meets in one task.
    """
    spark = df.sparkSession
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("text")) for c in columns
    ]) if columns else F.expr("CAST(array() AS array<struct<column: string, text: string>>)")).alias("p"))
    ranges = work_path(spark, "sorted-texts")
    (pairs.select("p.column", "p.text").where(F.col("text").isNotNull()).distinct()
     .repartitionByRange("column", "text").sortWithinPartitions("column", "text")
     .select("column", "text", F.monotonically_increasing_id().alias("position")).write.parquet(ranges))
    texts = spark.read.parquet(ranges).withColumn("range", F.shiftright("position", PARTITION_SHIFT))
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (texts.groupBy("column", "range").agg(F.count(F.lit(1)).alias("size"), F.min("position").alias("first"))
              .select("column", "range", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    path = work_path(spark, "dictionary")
    (texts.join(starts, ["column", "range"])
     .select("column", "text", (F.col("position") + F.col("shift")).alias("code")).write.parquet(path))
    return path


def encode_texts(df: DataFrame, dictionary: str, columns: Mapping[str, str], unknown: int | None = -1) -> DataFrame:
    """Replace text columns by their codes (bigint); all other columns stay as they are.

    ``columns`` names, for each column of ``df``, its column in the dictionary at
    the path ``dictionary``.  Text that the dictionary lacks gets ``unknown``,
    null stays null.
    """
    entries = df.sparkSession.read.schema("column string, text string, code bigint").parquet(dictionary)
    out, codes = df, {}
    for i, (name, entry) in enumerate(columns.items()):
        known = entries.where(F.col("column") == entry).select(F.col("text").alias(f"_text{i}"),
                                                               F.col("code").alias(f"_code{i}"))
        out = out.join(known, F.col(f"`{name}`") == F.col(f"_text{i}"), "left")
        codes[name] = F.when(F.col(f"`{name}`").isNotNull(), F.coalesce(f"_code{i}", F.lit(unknown).cast("bigint")))
    return out.select(*[(codes[c] if c in codes else F.col(f"`{c}`")).alias(c) for c in df.columns])
