"""playframe: play-by-play football analytics and play classification on Spark.

The package joins game, play, player, tracking, venue and weather tables into
analysis marts, derives ordered features such as running ANY/A and player
usage, prepares model features, trains and evaluates classifiers, and builds
and scores synthetic rows.  Every job is a Spark DataFrame plan or a
``pyspark.ml`` fit; only statistics and model parameters reach the driver.

Importing the package does no work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
