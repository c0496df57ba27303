"""Linear regression model for predicting tip amounts.

Payment type is categorical but is used as a numeric feature. This captures its main effect, since
tips are recorded for cards (1) and not for cash (2); its coefficient has no further interpretation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.ml import regression
from tiermill.operators.sampling import split_label
from tiermill.plans.taxi.data import PICKUP_TIME_COL, read_trips
from tiermill.plans.taxi.measures import trainable
from tiermill.sources.tables import overwrite, stored_row_id

log = logging.getLogger(__name__)

FEATURES = ("trip_distance", "fare_amount", "passenger_count", "payment_type")
LABEL_COL = "tip_amount"


def tip_training_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42
) -> DataFrame:
    """Return the feature array, tip label and train/test assignment for each usable trip."""
    features = F.array(*(F.col(name).cast("double") for name in FEATURES))
    dataset = _prepare_dataset(read_trips(spark, data_dir), train_share, seed)
    return dataset.select(features.alias("features"), LABEL_COL, "set_name")


def tip_regression(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Fit the tip model on the training split and return its coefficients and test metrics.

    The test set is written to ``target`` with actual and predicted tips. The model's columns are
    null if the training set is empty.
    """
    dataset = _prepare_dataset(read_trips(spark, data_dir), train_share, seed)
    is_test = F.col("set_name") == "test"
    weights, prediction = _fit(dataset.where(~is_test))

    test_predictions = dataset.where(is_test).select(
        *FEATURES,
        F.col(LABEL_COL).alias("actual_tip"),
        F.round(prediction, 2).alias("predicted_tip"),
    )
    overwrite(
        test_predictions, target or scratch.new_scratch_path(spark, "held-out-tips")
    )
    return dataset.agg(
        F.count("*").alias("usable_rows"),
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        *(
            F.lit(weights.get(name)).cast("double").alias(f"coef_{name}")
            for name in FEATURES
        ),
        F.lit(weights.get("intercept")).cast("double").alias("intercept"),
        *regression.regression_metrics(F.when(is_test, F.col(LABEL_COL)), prediction),
    )


def tip_scoring_newest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for usable trips in the latest file month, training on the earlier months."""
    trips = read_trips(spark, data_dir)
    latest_month = trips.agg(F.max("file_month")).first()[0]
    usable_trips = trips.where(trainable())
    weights, prediction = _fit(
        usable_trips.where(F.col("file_month") < F.lit(latest_month))
    )

    scored = usable_trips.where(F.col("file_month") == F.lit(latest_month)).select(
        PICKUP_TIME_COL,
        *FEATURES,
        LABEL_COL,
        prediction.alias("prediction"),
        F.round(prediction, 2).alias("predicted_tip"),
    )
    if not weights:
        return scored.limit(0)
    metrics = scored.agg(
        *regression.regression_metrics(LABEL_COL, "prediction")
    ).first()
    log.info("scored %s: RMSE %s, R2 %s", latest_month, metrics.rmse, metrics.r2)
    return scored


def _prepare_dataset(trips: DataFrame, train_share: float, seed: int) -> DataFrame:
    split_fractions = {"train": train_share, "test": 1 - train_share}
    set_name = split_label(split_fractions, stored_row_id("taxi_trips"), seed)
    return trips.where(trainable()).select(
        *FEATURES, LABEL_COL, set_name.alias("set_name")
    )


def _fit(train_set: DataFrame) -> tuple[dict[str, float], Column]:
    """Return fitted weights by name and a prediction column, or ``{}`` and null for empty input."""
    model = regression.fit_linear_regression(train_set, FEATURES, LABEL_COL)
    if model is None:
        log.warning("there are no trips to train the tip model on")
        return {}, F.lit(None).cast("double")
    weights = dict.fromkeys(FEATURES, 0.0) | regression.coefficients(model)
    weights["intercept"] = regression.intercept(model)
    log.info("tip model: %s", weights)
    return weights, regression.prediction(model)
