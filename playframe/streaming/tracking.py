"""Incremental ingest of weekly tracking files into one table partitioned by week.

The landing folder is read as a file stream with the declared tracking
schema; each micro-batch is joined to the (static, small) games table for the
week and appended by Spark's file sink, whose commit log makes every row land
exactly once.  A batch takes files up to a total size, so that it keeps the whole
cluster busy however many files a week comes in.  Stopping and restarting with the same checkpoint resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playframe.sources import schemas

TRACKING_WITH_WEEK = [*schemas.column_names(schemas.TRACKING), "week"]
#: Bytes of files that one batch takes.
BATCH_SIZE = 1 << 30


def tracking_stream(spark: SparkSession, landing: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    return (spark.readStream.schema(schemas.TRACKING).option("maxBytesPerTrigger", batch_size)
            .option("recursiveFileLookup", "true").parquet(landing))


def with_week(frames: DataFrame, games: DataFrame) -> DataFrame:
    """Frames with ``week`` of their game (null for an unknown game)."""
    weeks = games.select(F.col("gameId").alias("_wk_game"), F.col("week").cast("int").alias("week"))
    return (frames.join(weeks, F.col("gameId") == F.col("_wk_game"), "left")
            .select(*schemas.column_names(schemas.TRACKING), "week"))


def start_tracking_ingest(spark: SparkSession, landing: str, games: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True, batch_size: int = BATCH_SIZE) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""
    writer = (with_week(tracking_stream(spark, landing, batch_size), games)
              .writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
              .partitionBy("week").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The ingested table (the sink's commit log decides which files count)."""
    return spark.read.parquet(output).select(*TRACKING_WITH_WEEK)
