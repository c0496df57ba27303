"""Collaborative filtering movie recommendations and holdout evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.ml.recommender import fit_factor_model
from tiermill.ml.regression import regression_metrics
from tiermill.operators.cleaning import deduplicate_by_key
from tiermill.operators.joins import join_lookup
from tiermill.operators.ordered import descending, group_sum, row_number, scan_groups
from tiermill.plans.ratings.data import is_valid_rating, read_movies, read_ratings

log = logging.getLogger(__name__)

_OUTPUT_NAMES = {"user": "userid", "item": "movieid"}


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per ``user`` and ``item``, breaking ties by highest rating."""
    valid_ratings = ratings.where(is_valid_rating()).withColumnsRenamed(
        {"userid": "user", "movieid": "item"}
    )
    return deduplicate_by_key(valid_ratings, ["user", "item"], ["rated_at", "rating"])


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    rank: int = 8,
    iterations: int = 5,
    regularization: float = 0.1,
) -> DataFrame:
    """Recommend to each user the unrated movies with the highest predicted rating."""
    latest_ratings = get_latest_ratings(read_ratings(spark, data_dir)).drop("rated_at")
    latest_ratings = scratch.materialize(latest_ratings, "opinions")
    model = fit_factor_model(latest_ratings, rank, iterations, regularization)
    recommendations = model.recommend(latest_ratings, top).withColumnsRenamed(
        _OUTPUT_NAMES
    )
    with_titles = join_lookup(
        recommendations,
        read_movies(spark, data_dir).select("movieid", "title"),
        ["movieid"],
    )
    return with_titles.select("userid", "place", "movieid", "title", "score")


def rating_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    hold_out_one_in: int = 5,
    rank: int = 8,
    iterations: int = 5,
    regularization: float = 0.1,
) -> DataFrame:
    """Train on each user's earlier ratings, predict the most recent ones, and log the RMSE.

    Holdout ratings of movies absent from the training set (cold start) cannot be predicted and are
    dropped.
    """
    ranked_ratings = scan_groups(
        scratch.materialize(
            get_latest_ratings(read_ratings(spark, data_dir)), "opinions"
        ),
        ["user"],
        [descending("rated_at"), "item"],
        recency=row_number(),
        rated=group_sum(F.lit(1)),
    )
    is_held_out = F.col("recency") * hold_out_one_in <= F.col("rated")
    split_df = ranked_ratings.select(
        "user", "item", "rating", is_held_out.alias("held_out")
    )
    split_df = scratch.materialize(split_df, "holdout")
    holdout_df = split_df.where("held_out").drop("held_out")

    model = fit_factor_model(
        split_df.where(~F.col("held_out")), rank, iterations, regularization
    )
    predictions = scratch.materialize(model.predict(holdout_df), "predictions")
    prediction_count, rmse, _ = predictions.agg(
        F.count("*"), *regression_metrics("rating", "prediction")
    ).first()
    log.info(
        "held-out RMSE %s; %d ratings dropped",
        rmse,
        holdout_df.count() - prediction_count,
    )
    return predictions.withColumnsRenamed(_OUTPUT_NAMES)
