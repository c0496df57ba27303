"""Schemas, readers and validation for movie ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.text import split_distinct
from tiermill.sources.delimited import SPLITTABLE, read_csv
from tiermill.sources.tables import read_table

# Schemas of the published files. ``rated_at`` is in Unix epoch seconds (UTC).
RATING_SCHEMA = "userid bigint, movieid bigint, rating double, rated_at bigint"
MOVIE_SCHEMA = "movieid bigint, title string, genres string"

MIN_VOTES = 20


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings."""
    return read_table(spark, data_dir, "movie_ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue, which has one row per movie. Some rated movies are missing from it."""
    return read_table(spark, data_dir, "movies")


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published ratings CSV. All fields are numeric, so large files are splittable."""
    return read_csv(spark, path, RATING_SCHEMA, SPLITTABLE)


def read_movie_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published movie catalogue CSV."""
    return read_csv(spark, path, MOVIE_SCHEMA)


def is_valid_rating() -> Column:
    """Check that the rating is between 0.5 and 5 stars, inclusive."""
    return F.col("rating").between(0.5, 5)


def get_valid_votes(ratings: DataFrame) -> DataFrame:
    """Return valid ratings without exact duplicates. Re-rating a movie counts as another vote."""
    return ratings.where(is_valid_rating()).distinct()


def genre_list() -> Column:
    """Split ``genres`` into an array, deduplicated by exact match."""
    return split_distinct("genres", "|")
