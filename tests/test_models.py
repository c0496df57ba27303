"""Tests that validate the models against NumPy least squares, brute force and holdout data."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tests.comparing import run_duckdb_query, to_sorted_tuples
from tests.tables import trip, write_tables
from tiermill.ml import recommender, regression
from tiermill.ml.classifier import with_predicted_probability
from tiermill.ml.recommender import FactorModel, fit_factor_model
from tiermill.plans.accidents.severity import accident_severity_model
from tiermill.plans.ratings.recommendations import (
    movie_recommendations,
    rating_holdout_predictions,
)
from tiermill.plans.taxi import tips

FEATURES = list(tips.FEATURES)
VALID_TRIPS_SQL = """
    SELECT * FROM taxi_trips
    WHERE fare_amount > 0 AND fare_amount < 200 AND trip_distance > 0 AND trip_distance < 100
      AND tip_amount >= 0 AND tip_amount < 100 AND passenger_count >= 1 AND payment_type NOTNULL
"""
LATEST_RATINGS_SQL = """
    WITH latest AS (
        SELECT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
        QUALIFY row_number() OVER (
            PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, rating DESC
        ) = 1
    )
    SELECT userid, movieid, rating,
           row_number() OVER (PARTITION BY userid ORDER BY rated_at DESC NULLS LAST, movieid)
               <= count(*) OVER (PARTITION BY userid) // 5 AS held_out
    FROM latest
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_design_matrix(pdf):
    return np.column_stack([pdf[FEATURES].to_numpy(float), np.ones(len(pdf))])


def fit_least_squares(pdf):
    return np.linalg.lstsq(
        build_design_matrix(pdf), pdf["tip_amount"].to_numpy(), rcond=None
    )[0]


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_split_includes_each_valid_trip_once_and_is_deterministic(spark, data_dir):
    split_df = tips.tip_training_split(spark, data_dir)
    expected_sql = (
        f"SELECT [{', '.join(FEATURES)}], tip_amount FROM ({VALID_TRIPS_SQL})"
    )
    assert to_sorted_tuples(split_df.drop("set_name")) == to_sorted_tuples(
        run_duckdb_query(data_dir, expected_sql)
    )
    assert to_sorted_tuples(split_df) == to_sorted_tuples(
        tips.tip_training_split(spark, data_dir)
    )

    train_count = F.count_if(F.col("set_name") == "train")
    for _, n_rows, n_train in (
        split_df.rollup(F.col("features")[3]).agg(F.count("*"), train_count).collect()
    ):
        assert abs(n_train - 0.8 * n_rows) <= 2 * math.sqrt(n_rows) + 2


def test_tip_model_matches_least_squares_fit_on_training_set(spark, data_dir, tmp_path):
    pdf = tips.tip_training_split(spark, data_dir).toPandas()
    pdf[FEATURES] = np.stack(pdf["features"])
    train = pdf[pdf["set_name"] == "train"]
    test = pdf[pdf["set_name"] == "test"]
    weights = fit_least_squares(train)
    errors = build_design_matrix(test) @ weights - test["tip_amount"]
    r2 = 1 - rmse(errors) ** 2 / np.var(test["tip_amount"])

    report = tips.tip_regression(spark, data_dir, str(tmp_path)).first()
    assert report == pytest.approx(
        (len(pdf), len(train), len(test), *weights, rmse(errors), r2)
    )
    predictions = spark.read.parquet(str(tmp_path)).toPandas()
    assert sorted(predictions["actual_tip"]) == sorted(test["tip_amount"])
    assert list(predictions["predicted_tip"]) == pytest.approx(
        np.round(build_design_matrix(predictions) @ weights, 2)
    )


def test_latest_month_is_scored_by_model_trained_on_earlier_months(
    spark, data_dir, reported
):
    valid_trips = run_duckdb_query(data_dir, VALID_TRIPS_SQL).to_pandas()
    is_latest_month = valid_trips["file_month"] == valid_trips["file_month"].max()
    scored = tips.tip_scoring_newest_month(spark, data_dir).toPandas()
    assert sorted(scored["tip_amount"]) == sorted(
        valid_trips["tip_amount"][is_latest_month]
    )
    expected = build_design_matrix(scored) @ fit_least_squares(
        valid_trips[~is_latest_month]
    )
    assert list(scored["prediction"]) == pytest.approx(expected, abs=1e-9)
    assert list(scored["predicted_tip"]) == pytest.approx(np.round(expected, 2))
    assert "intercept" in reported.text
    assert "RMSE" in reported.text


@pytest.mark.parametrize("fares", [[5], [5, 5], [5, 9], [5, 9, 12, 30, 31, 70]])
def test_regression_handles_constant_and_collinear_features(spark, tmp_path, fares):
    rows = [
        trip(
            fare_amount=fare,
            trip_distance=fare / 4,
            tip_amount=fare / 5 + i % 2,
            file_month=month,
        )
        for i, fare in enumerate(fares)
        for month in ("2024-01", "2024-02")
    ]
    data_dir = write_tables(tmp_path, taxi_trips=rows)
    scored = tips.tip_scoring_newest_month(spark, data_dir).toPandas()
    expected = build_design_matrix(scored) @ fit_least_squares(scored)
    assert list(scored["prediction"]) == pytest.approx(expected, abs=1e-7)


def test_constant_feature_is_dropped_despite_floating_point_error(spark):
    rows = [(7.07, 53.26, 1, 0.63), (7.07, 54.85, 1, 8.4), (7.07, 4.89, 3, 8.69)]
    train_df = spark.createDataFrame(
        rows, "miles double, fare double, people int, tip double"
    )
    model = regression.fit_linear_regression(
        train_df, ["miles", "fare", "people"], "tip"
    )
    assert list(regression.coefficients(model)) == ["fare", "people"]
    assert (
        train_df.agg(
            *regression.regression_metrics("tip", regression.prediction(model))
        ).first()[0]
        < 1e-9
    )


def test_empty_training_set_produces_no_model(spark, empty_dir, tmp_path):
    single_month_dir = write_tables(tmp_path, taxi_trips=[trip()])
    assert tips.tip_scoring_newest_month(spark, single_month_dir).isEmpty()
    assert tips.tip_regression(spark, empty_dir).first() == (0, 0, 0, *[None] * 7)


def test_reloaded_model_matches_prediction_expression(spark, tmp_path):
    df = spark.range(20).select(
        F.col("id").alias("fare"), (1 + 0.2 * F.col("id")).alias("tip")
    )
    regression.fit_linear_regression(df, ["fare"], "tip").write().overwrite().save(
        str(tmp_path)
    )
    model = PipelineModel.load(str(tmp_path))
    assert regression.coefficients(model) == pytest.approx({"fare": 0.2})
    metrics = regression.regression_metrics("prediction", regression.prediction(model))
    assert model.transform(df).agg(*metrics).first() == pytest.approx((0, 1), abs=1e-12)


@pytest.mark.parametrize("tile", [7, 1000])
def test_tiled_recommendations_match_brute_force(spark, tile):
    rng = np.random.default_rng(5)
    user_factors, item_factors = (
        rng.normal(size=(n, 3)).astype(np.float32) for n in (40, 30)
    )
    seen = rng.random((40, 30)) < 0.4
    seen[0], seen[1], seen[2, 2:] = True, False, True
    model = FactorModel(
        spark.createDataFrame(
            enumerate(user_factors.tolist()), "user bigint, user_factors array<float>"
        ),
        spark.createDataFrame(
            enumerate(item_factors.tolist()), "item bigint, item_factors array<float>"
        ),
    )
    seen_with_unknown_item = [*np.argwhere(seen).tolist(), [3, 999]]
    seen_df = spark.createDataFrame(seen_with_unknown_item, "user long, item long")

    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        top_items = [item for item in np.argsort(-scores) if not seen[user, item]][:5]
        expected += [(user, rank, item) for rank, item in enumerate(top_items, start=1)]
    assert (
        to_sorted_tuples(model.recommend(seen_df, 5, tile, tile).drop("score"))
        == expected
    )


def test_every_user_gets_unrated_movies_by_descending_score(spark, any_dir):
    ratings = run_duckdb_query(any_dir, LATEST_RATINGS_SQL).to_pandas()
    titles = dict(
        to_sorted_tuples(run_duckdb_query(any_dir, "SELECT movieid, title FROM movies"))
    )
    recs = movie_recommendations(spark, any_dir).toPandas().sort_values("place")
    assert set(recs["userid"]) <= set(ratings["userid"])
    assert list(recs["title"]) == [titles.get(movie_id) for movie_id in recs["movieid"]]
    assert np.isfinite(recs["score"]).all()

    catalogue = set(ratings["movieid"])
    for user_id, user_ratings in ratings.groupby("userid"):
        user_recs = recs[recs["userid"] == user_id]
        unrated = catalogue - set(user_ratings["movieid"])
        assert list(user_recs["place"]) == list(range(1, min(10, len(unrated)) + 1))
        assert user_recs["movieid"].is_unique and set(user_recs["movieid"]) <= unrated
        assert user_recs["score"].is_monotonic_decreasing


def test_recommended_movies_are_above_average_and_diverse(spark, sample_dir):
    ratings = run_duckdb_query(sample_dir, LATEST_RATINGS_SQL).to_pandas()
    recommended = movie_recommendations(spark, sample_dir).toPandas()["movieid"]
    mean_ratings = ratings.groupby("movieid")["rating"].mean()
    assert recommended.map(mean_ratings).mean() > ratings["rating"].mean()
    assert recommended.nunique() > 30


def test_latest_20_percent_of_ratings_per_user_are_held_out(spark, any_dir, reported):
    ratings = to_sorted_tuples(run_duckdb_query(any_dir, LATEST_RATINGS_SQL))
    train_movie_ids = {movie_id for _, movie_id, _, held_out in ratings if not held_out}
    holdout = [row[:3] for row in ratings if row[3]]
    expected = [row for row in holdout if row[1] in train_movie_ids]
    predictions = to_sorted_tuples(rating_holdout_predictions(spark, any_dir))
    assert [row[:3] for row in predictions] == expected
    assert all(math.isfinite(row[3]) for row in predictions)
    assert f"; {len(holdout) - len(expected)} ratings dropped" in reported.text


def test_holdout_predictions_beat_mean_baseline(spark, sample_dir):
    ratings = run_duckdb_query(sample_dir, LATEST_RATINGS_SQL).to_pandas()
    train_mean = ratings["rating"][~ratings["held_out"]].mean()
    scored = rating_holdout_predictions(spark, sample_dir).toPandas()
    assert rmse(scored["rating"] - scored["prediction"]) < 0.8 * rmse(
        scored["rating"] - train_mean
    )


@pytest.fixture
def five_ratings_each():
    """Generate five ratings per user from movie quality, user bias and noise, at times 0 to 4."""
    rng = np.random.default_rng(7)
    quality, rows = rng.normal(3.2, 0.7, size=300), []
    for user_id, user_bias in enumerate(rng.normal(0, 0.4, size=600)):
        for rated_at, movie_id in enumerate(rng.choice(300, size=5, replace=False)):
            rating = np.clip(quality[movie_id] + user_bias + rng.normal(0, 0.3), 0.5, 5)
            rows.append(
                {
                    "userid": user_id,
                    "movieid": movie_id,
                    "rating": rating,
                    "rated_at": rated_at,
                }
            )
    return rows


def test_sparse_ratings_are_predicted_accurately_without_leakage(
    spark, five_ratings_each, tmp_path
):
    def predict(rows):
        scored_df = rating_holdout_predictions(
            spark, write_tables(tmp_path, movie_ratings=rows)
        )
        return scored_df.toPandas().sort_values("userid")

    scored = predict(five_ratings_each)
    assert rmse(scored["rating"] - scored["prediction"]) < 0.8 * scored["rating"].std()
    altered = [
        row | {"rating": 0.5} if row["rated_at"] == 4 else row
        for row in five_ratings_each
    ]
    assert list(predict(altered)["prediction"]) == pytest.approx(
        list(scored["prediction"])
    )


def test_hot_item_is_spread_across_all_als_blocks(spark, monkeypatch):
    """Movie 0 is a hot key rated by every user; ratings are high when user and movie ID parity match."""
    fit_inputs, original_fit = [], ALS.fit
    monkeypatch.setattr(
        ALS, "fit", lambda als, df: fit_inputs.append(df) or original_fit(als, df)
    )
    monkeypatch.setattr(recommender, "_MIN_PART_RATINGS", 50)
    item_expr = "explode(array(0, 1 + id % 11, 12 + id % 13)) AS item"
    ratings = spark.range(1200).selectExpr("id AS user", item_expr)
    ratings = ratings.selectExpr("*", "if(user % 2 = item % 2, 5d, 1d) AS rating")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = fit_factor_model(ratings, rank=2, iterations=8)

    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert fit_inputs[0].count() == 3600 and model.items.count() == 25
    block_counts = (
        fit_inputs[0].where("item = 0").groupBy(F.col("item_id") % 4).count().collect()
    )
    assert len(block_counts) == 4 and max(count for _, count in block_counts) < 500
    predictions = model.predict(ratings.where("item = 0")).collect()
    errors = [row.prediction - row.rating for row in predictions]
    assert len(errors) == 1200 and rmse(errors) < 1


def test_probabilities_approximate_training_label_frequencies(spark):
    counts = [("a", True, True, 800), ("a", False, True, 200), (None, True, True, 100)]
    counts += [
        (None, False, True, 900),
        ("a", False, False, 5000),
        ("new", True, False, 1),
    ]
    df = spark.createDataFrame(
        counts, "kind string, hurt boolean, train boolean, n int"
    )
    df = df.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    scored = with_predicted_probability(df, [["kind"]], "hurt", F.col("train"), "risk")
    null_risk, seen_risk, unseen_risk = (
        risk for _, risk in to_sorted_tuples(scored.select("kind", "risk").distinct())
    )
    assert (null_risk, seen_risk) == pytest.approx(
        (0.1, 0.8), abs=0.01
    ) and null_risk < unseen_risk < seen_risk


def test_every_person_with_known_severity_gets_a_risk_score(spark, any_dir, reported):
    expected_sql = """
        SELECT DISTINCT id_usager, num_acc, grav IN (2, 3) FROM accident_persons
        WHERE grav BETWEEN 1 AND 4 AND num_acc IN (SELECT num_acc FROM accidents)
    """
    rows = to_sorted_tuples(accident_severity_model(spark, any_dir))
    assert [row[:3] for row in rows] == to_sorted_tuples(
        run_duckdb_query(any_dir, expected_sql)
    )
    assert all(0 <= risk <= 1 for *_, risk in rows)
    assignments = {(accident_id, set_name) for _, accident_id, _, set_name, _ in rows}
    n_train = sum(set_name == "train" for _, set_name in assignments)
    assert len(assignments) == len(dict(assignments))
    assert abs(n_train - 0.8 * len(assignments)) <= 2 * math.sqrt(len(assignments)) + 2
    assert "held-out mean squared error" in reported.text
