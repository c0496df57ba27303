"""Reports on movie rankings, genre popularity and user rating behaviour.

Votes are aggregated per movie before joining the catalogue, so popular movies do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.joins import join_lookup
from tiermill.operators.profiling import sample_stddev
from tiermill.operators.ranking import top_k, top_n_per_group
from tiermill.plans.ratings.data import (
    MIN_VOTES,
    genre_list,
    is_valid_rating,
    read_movies,
    read_ratings,
    get_valid_votes,
)


def aggregate_by_movie(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the vote count (``votes``) and rating sum (``stars``) per rated catalogue movie."""
    totals = votes.groupBy("movieid").agg(
        F.count("*").alias("votes"), F.sum("rating").alias("stars")
    )
    return totals.join(movies, "movieid")


def aggregate_by_genre(totals: DataFrame) -> DataFrame:
    """Return votes, movie count and mean rating per genre; a movie counts in each of its genres."""
    return _roll_up_totals(totals.withColumn("genre", F.explode(genre_list())), "genre")


def get_top_movies_by_genre(
    totals: DataFrame, min_votes: int = MIN_VOTES, top: int = 10
) -> DataFrame:
    """Return each genre's top movies by mean rating, among those with at least ``min_votes``."""
    eligible_movies = _filter_by_min_votes(
        totals, min_votes, F.explode(genre_list()).alias("genre")
    )
    return top_n_per_group(eligible_movies, ["genre"], _ranking_order(), top)


def top_rated_movies(
    spark: SparkSession, data_dir: str, min_votes: int = MIN_VOTES, top: int = 10
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes``, breaking ties by most votes."""
    return top_k(
        _filter_by_min_votes(_read_movie_totals(spark, data_dir), min_votes),
        _ranking_order(),
        top,
    )


def genre_ranking(
    spark: SparkSession, data_dir: str, min_votes: int = MIN_VOTES, top: int = 10
) -> DataFrame:
    """Rank the top-rated movies within each genre."""
    return get_top_movies_by_genre(_read_movie_totals(spark, data_dir), min_votes, top)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count, movie count, exact distinct user count and mean rating per genre."""
    genres = read_movies(spark, data_dir).select(
        "movieid", genre_list().alias("genres")
    )
    user_movies = (
        read_ratings(spark, data_dir)
        .where(is_valid_rating())
        .select("userid", "movieid")
    )
    user_counts = (
        join_lookup(user_movies, genres, ["movieid"], "inner")
        .select("userid", F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count_distinct("userid").alias("user_count"))
    )
    popularity = aggregate_by_genre(_read_movie_totals(spark, data_dir)).join(
        user_counts, "genre"
    )
    return popularity.select(
        "genre", "votes", "movie_count", "user_count", "mean_rating"
    )


def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate votes and mean rating by release year, parsed from the end of the movie title."""
    year = F.regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")
    totals_with_year = _read_movie_totals(spark, data_dir).withColumn(
        "release_year", year
    )
    return _roll_up_totals(totals_with_year, "release_year")


def movie_catalogue_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes, distinct user count and mean rating for every movie, including unrated ones."""
    totals = (
        get_valid_votes(read_ratings(spark, data_dir))
        .groupBy("movieid")
        .agg(
            F.count("*").alias("votes"),
            F.count_distinct("userid").alias("user_count"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    all_movies = totals.join(read_movies(spark, data_dir), "movieid", "right")
    return all_movies.select("movieid", "title", *totals.columns[1:]).fillna(
        0, ["votes", "user_count"]
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count, distinct movie count and rating summary statistics per user."""
    return (
        get_valid_votes(read_ratings(spark, data_dir))
        .groupBy("userid")
        .agg(
            F.count("*").alias("votes"),
            F.count_distinct("movieid").alias("movie_count"),
            F.avg("rating").alias("mean_rating"),
            sample_stddev("rating").alias("stddev_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def _read_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_movie(
        get_valid_votes(read_ratings(spark, data_dir)), read_movies(spark, data_dir)
    )


def _roll_up_totals(totals: DataFrame, group_col: str) -> DataFrame:
    return totals.groupBy(group_col).agg(
        F.sum("votes").alias("votes"),
        F.count("*").alias("movie_count"),
        (F.sum("stars") / F.sum("votes")).alias("mean_rating"),
    )


def _filter_by_min_votes(
    totals: DataFrame, min_votes: int, *extra_cols: Column
) -> DataFrame:
    mean_rating = (F.col("stars") / F.col("votes")).alias("mean_rating")
    eligible_movies = totals.where(F.col("votes") >= min_votes)
    return eligible_movies.select("movieid", "title", "votes", mean_rating, *extra_cols)


def _ranking_order() -> list[Column]:
    return [F.desc("mean_rating"), F.desc("votes"), F.asc("movieid")]
