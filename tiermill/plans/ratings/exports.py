"""Export ratings to other file formats."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.operators.joins import join_lookup
from tiermill.plans.ratings.data import read_movies, read_ratings
from tiermill.sources.formats import write_copies
from tiermill.sources.storage import stored_bytes
from tiermill.sources.tables import from_values, overwrite_verified

# The (file format, compression codec) pairs to benchmark.
STORAGE_FORMATS = (
    ("csv", "none"),
    ("csv", "gzip"),
    ("json", "gzip"),
    ("parquet", "snappy"),
    ("parquet", "zstd"),
    ("orc", "zstd"),
)


def ratings_orc_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all ratings with their movie titles as ORC, and return the verified copy."""
    ratings = read_ratings(spark, data_dir)
    titles = read_movies(spark, data_dir).select("movieid", "title")
    ratings_with_titles = join_lookup(ratings, titles, ["movieid"]).select(
        *ratings.columns, "title"
    )
    target = target or scratch.new_scratch_path(spark, "ratings-orc")
    return overwrite_verified(ratings_with_titles, target, file_format="orc")


def ratings_codec_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ratings in several formats and codecs, and compare size and read time.

    The copies are read sequentially so that resource contention does not distort the timings.
    """
    ratings = read_ratings(spark, data_dir)
    root = target or scratch.new_scratch_path(spark, "rating-formats")
    results = []
    for copy in write_copies(ratings, root, STORAGE_FORMATS):
        start_time = time.perf_counter()
        df = copy.read(spark, ratings.schema)
        stats = df.agg(
            F.count("*"), F.count_distinct("movieid"), F.sum("rating")
        ).first()
        read_seconds = time.perf_counter() - start_time
        size_bytes = stored_bytes(spark, copy.path)
        results.append((copy.file_format, copy.codec, *stats, size_bytes, read_seconds))
    return from_values(
        spark,
        results,
        "file_format string, codec string, row_count bigint, movie_count bigint, "
        "rating_sum double, size_bytes bigint, read_seconds double",
    )
