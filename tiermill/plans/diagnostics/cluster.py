"""Preflight jobs that smoke-test the cluster and detect hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.layout import union_all
from tiermill.operators.profiling import profile_key_skew
from tiermill.sources.tables import read_table

# The main join and grouping key of each large table.
MAIN_KEYS = {
    "taxi_trips": "pulocationid",
    "movie_ratings": "movieid",
    "accidents": "dep",
}


def key_skew_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each main key's most frequent values, with their row share and ratio to the mean."""
    return union_all(
        profile_key_skew(read_table(spark, data_dir, table), key, top).select(
            F.lit(key).alias("key_name"), "*"
        )
        for table, key in MAIN_KEYS.items()
    )


def even_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the integers from 1 to the taxi trip count and return the even squares.

    This smoke test has a known result and exercises every executor at the scale of the real data.
    """
    numbers = spark.range(
        1, read_table(spark, data_dir, "taxi_trips").count() + 1
    ).toDF("n")
    squares = numbers.withColumn("square", F.col("n") * F.col("n"))
    return squares.where(F.col("square") % 2 == 0)
