"""End-to-end pipeline from raw rating and movie files to result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.times import epoch_to_utc_date
from tiermill.operators.counting import RowCounter
from tiermill.operators.layout import cached
from tiermill.plans.layers import LayerWriter, union_reports
from tiermill.plans.ratings.data import read_movie_csv, read_rating_csv, get_valid_votes
from tiermill.plans.ratings.reports import (
    get_top_movies_by_genre,
    aggregate_by_genre,
    aggregate_by_movie,
)

_MAX_EPOCH_SECONDS = 253_402_300_799


def get_votes_with_year(ratings: DataFrame) -> DataFrame:
    """Return valid votes dated from 1970 to 9999 (UTC), with a ``year`` column added."""
    in_range_ratings = ratings.where(F.col("rated_at").between(0, _MAX_EPOCH_SECONDS))
    return get_valid_votes(in_range_ratings).withColumn(
        "year", F.year(epoch_to_utc_date("rated_at"))
    )


def rating_layers_end_to_end(
    spark: SparkSession, ratings_csv: str, movies_csv: str, target: str
) -> DataFrame:
    """Build the clean layer and yearly, genre and top-movie results from rating and movie CSVs."""
    writer = LayerWriter(target)
    raw_counter = RowCounter(read_rating_csv(spark, ratings_csv))
    movies = read_movie_csv(spark, movies_csv)
    clean_df = writer.write_clean(
        "votes", raw_counter, get_votes_with_year(raw_counter.table), ["year"]
    )

    yearly_stats = clean_df.groupBy("year").agg(
        F.count("*").alias("votes"), F.avg("rating").alias("mean_rating")
    )
    with cached(aggregate_by_movie(clean_df, movies)) as totals:
        results = writer.write_results(
            {
                "year": yearly_stats,
                "genre": aggregate_by_genre(totals),
                "genre_top": get_top_movies_by_genre(totals),
            }
        )
    return union_reports(results).select(
        "analysis", "group_key", "movieid", "place", "votes", "mean_rating"
    )
