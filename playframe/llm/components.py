"""Connected components of a large table of links, by label spreading and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.session import work_path


def components(links: DataFrame) -> DataFrame:
    """Columns `node` and `root`, the least node it is linked to over any number of links.

    `links` has two columns of type long, `a` and `b`.  Each round gives a node
    the least root among its neighbours and then that root's own root, so the
    number of rounds grows with the logarithm of the longest chain.  Rounds end
    when nothing changes; each is written to the shared folder.
    """
    spark = links.sparkSession

    def written(frame: DataFrame) -> DataFrame:
        table = work_path(spark, "components")
        frame.write.parquet(table)
        return spark.read.parquet(table)

    links = links.where("a <> b")
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
                    .withColumn("changed", F.lit(True)))
    while not roots.where("changed").isEmpty():
        near = (edges.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        spread = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        jump = roots.select(F.col("node").alias("new"), F.col("root").alias("beyond"))
        roots = written(spread.join(jump, "new", "left").select(
            "node", F.least("new", "beyond").alias("next"), "root")
            .select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("changed")))
    return roots.select("node", "root")
