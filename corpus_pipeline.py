"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents with the same columns; the last one
returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.importance import draw_by_importance, good_texts
from playframe.llm.packing import pack_documents
from playframe.llm.recompression import remove_repeated_passages
from playframe.llm.similar import link_similar_texts
from playframe.llm.toxicity import THRESHOLD, score_toxicity
from playframe.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below the threshold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, labels).where(F.col("score") < THRESHOLD).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to good text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return draw_by_importance(docs, good_texts(docs, labels)).where("selected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the row that is stored first; rows may share an id."""
    table = work_path(spark, "numbered-rows")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(table)
    rows = spark.read.parquet(table)
    linked = link_similar_texts(rows.select("number", "row.text"), key="number")
    return rows.join(linked.where("class_id <> number"), "number", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that an earlier place has too; the rest stays as written."""
    kept = remove_repeated_passages(docs, joined=False)
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    value = lambda c: F.when(F.col("removed") > 0, changed[c]).otherwise(F.col("row")[c]) if c in changed else F.col("row")[c]
    return kept.select(*(value(c).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        table = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(table)
        docs = spark.read.parquet(table)
    return STAGES[-1][1](spark, docs, data_dir)
