"""Linking feed rows to official plays as they arrive.

Each micro-batch of feed rows is linked to the static plays table and
written to its own folder of a link log (``log/batch=<id>``, overwritten if
the batch is replayed, so a restart never duplicates rows).  The next-play
label needs the later plays of a game, so the published table is
maintained per game bucket: the buckets touched by a batch are recomputed
from the log and replaced with a dynamic partition overwrite.  The result at
any time equals the batch link over all rows received so far, whatever the
arrival order or batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playframe.plans.feed import playable_feed, plays_clock_key, with_clock_key, with_next_play
from playframe.sources import schemas

GAME_BUCKETS = 64


def link_batch(feed: DataFrame, plays: DataFrame) -> DataFrame:
    """Link feed rows to plays (no next-play label yet)."""
    rows = with_clock_key(playable_feed(feed))
    keys = (plays.select(plays_clock_key(plays).alias("_play_join_id"), F.col("playId"))
            .where(F.col("_play_join_id").isNotNull()))
    return rows.join(keys, rows["joinId"] == keys["_play_join_id"], "inner").drop("_play_join_id")


def _bucket(col: str = "GameId"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(GAME_BUCKETS)).cast("int")


def start_feed_link(spark: SparkSession, landing: str, plays: DataFrame, table: str, checkpoint: str,
                    available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    log_dir = os.path.join(table, "log")
    out_dir = os.path.join(table, "linked")
    plays_keys = plays.select("gameId", "quarter", "gameClock", "playId")

    def publish(batch: DataFrame, batch_id: int) -> None:
        linked = link_batch(batch, plays_keys).withColumn("_bucket", _bucket())
        linked.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))
        touched = [r["_bucket"] for r in linked.select("_bucket").distinct().collect()]
        if not touched:
            return
        log = spark.read.parquet(log_dir).where(F.col("_bucket").isin(touched)).drop("batch")
        (with_next_play(log).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(out_dir))

    stream = (spark.readStream.schema(schemas.PBP).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing))
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


LINK_COLUMNS = [*schemas.column_names(schemas.PBP), "GameClock", "joinId", "playId", "NextPlay"]


def read_linked(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(table, "linked")).select(*LINK_COLUMNS)
