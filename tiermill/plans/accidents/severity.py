"""Predict the risk of serious injury for persons involved in an accident."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.ml.classifier import with_predicted_probability
from tiermill.operators.joins import join_lookup
from tiermill.operators.sampling import split_label
from tiermill.plans.accidents.data import (
    ACCIDENT_ID_COL,
    PERSON_ID_COL,
    SEVERITIES,
    VEHICLE_ID_COL,
    read_accidents,
    read_persons,
    read_vehicles,
    recorded,
)
from tiermill.sources.tables import read_table

log = logging.getLogger(__name__)

_PERSON_FEATURES = ("catu", "sexe")
_ACCIDENT_FEATURES = ("lum", "agglo", "atm", "collision")
# Include a road user/vehicle interaction: a lorry protects its driver but endangers a pedestrian.
_EFFECTS = [
    *([name] for name in (*_PERSON_FEATURES, *_ACCIDENT_FEATURES, "catv")),
    ["catu", "catv"],
]


def accident_severity_model(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42
) -> DataFrame:
    """Predict each person's probability of death or hospitalisation and log the test set MSE.

    The train/test split is by accident to avoid leakage, since persons in the same accident share
    most of their features.
    """
    persons = read_persons(
        spark, data_dir, VEHICLE_ID_COL, "grav", *map(recorded, _PERSON_FEATURES)
    )
    accidents = read_accidents(spark, data_dir, *map(recorded, _ACCIDENT_FEATURES))
    vehicles = read_vehicles(spark, data_dir, recorded("catv"))
    raw_persons = read_table(spark, data_dir, "accident_persons")
    features = persons.where(F.col("grav").isin(*SEVERITIES.values()))
    features = join_lookup(
        features, accidents, [ACCIDENT_ID_COL], "inner", "large", raw_persons
    )
    features = join_lookup(
        features,
        vehicles,
        [ACCIDENT_ID_COL, VEHICLE_ID_COL],
        "left",
        "large",
        raw_persons,
    )
    labels = {
        "serious": F.col("grav").isin(SEVERITIES["killed"], SEVERITIES["hospitalised"]),
        "set_name": split_label(
            {"train": train_share, "test": 1 - train_share}, ACCIDENT_ID_COL, seed
        ),
    }
    examples = scratch.materialize(features.withColumns(labels), "examples")

    is_train = F.col("set_name") == "train"
    scored = with_predicted_probability(examples, _EFFECTS, "serious", is_train, "risk")
    mse = F.avg(F.pow(F.col("risk") - F.col("serious").cast("int"), 2))
    log.info(
        "held-out mean squared error %s", scored.where(~is_train).agg(mse).first()[0]
    )
    return scored.select(PERSON_ID_COL, ACCIDENT_ID_COL, "serious", "set_name", "risk")
