"""Join the four accident tables without fanning out person rows across vehicles or roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.joins import join_lookup
from tiermill.operators.layout import union_all
from tiermill.plans.accidents.data import (
    ACCIDENT_ID_COL,
    PERSON_ID_COL,
    SEVERITIES,
    VEHICLE_ID_COL,
    read_accidents,
    read_persons,
    read_roads,
    read_vehicles,
    recorded,
)
from tiermill.sources.tables import read_table


def accident_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations across the four tables, with affected row counts.

    The tables are unioned and aggregated per accident rather than joined pairwise. Accidents and
    vehicles are only checked for existence, so they need no extra shuffle to deduplicate them.
    """

    def read_with_flag(table: str, flag_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).withColumn(flag_col, F.lit(1))

    persons = read_persons(spark, data_dir, VEHICLE_ID_COL)
    per_vehicle = (
        union_all([persons, read_with_flag("accident_vehicles", "vehicles")])
        .groupBy(ACCIDENT_ID_COL, VEHICLE_ID_COL)
        .agg(
            F.max("vehicles").alias("vehicles"), F.count(PERSON_ID_COL).alias("persons")
        )
        .withColumn("stranded", F.when(F.col("vehicles").isNull(), F.col("persons")))
    )
    places = read_with_flag("accident_places", "places").distinct()
    count_cols = ("places", "vehicles", "persons", "stranded")
    per_accident = (
        union_all([per_vehicle, places, read_with_flag("accidents", "accidents")])
        .groupBy(ACCIDENT_ID_COL)
        .agg(
            F.max("accidents").alias("accidents"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .fillna(0)
    )

    violations = [F.col("stranded").alias("person_without_vehicle")]
    for child in ("place", "vehicle", "person"):
        child_count = F.col(f"{child}s")
        accident_count = F.col("accidents")
        violations.append(
            F.when(accident_count == 0, child_count).alias(f"{child}_without_accident")
        )
        violations.append(
            F.when(child_count == 0, accident_count).alias(f"accident_without_{child}")
        )
    audit = per_accident.select(ACCIDENT_ID_COL, *violations).unpivot(
        ACCIDENT_ID_COL, None, "problem", "row_count"
    )
    return audit.where(F.col("row_count") > 0).select(
        "problem", ACCIDENT_ID_COL, "row_count"
    )


def accident_person_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each person with accident, vehicle and road attributes, or nulls if unmatched.

    All four tables grow together, so none is broadcast. Skewed accident and vehicle keys are salted
    to spread them across tasks.
    """
    accidents = read_accidents(spark, data_dir, "an", "dep", "atm")
    accident_roads = accidents.join(
        read_roads(spark, data_dir), ACCIDENT_ID_COL, "full"
    )
    vehicles = read_vehicles(spark, data_dir, "catv")
    source_persons = read_table(spark, data_dir, "accident_persons")

    persons = read_persons(spark, data_dir, VEHICLE_ID_COL, "catu", "grav")
    for lookup, join_keys in (
        (accident_roads, [ACCIDENT_ID_COL]),
        (vehicles, [ACCIDENT_ID_COL, VEHICLE_ID_COL]),
    ):
        persons = join_lookup(
            persons, lookup, join_keys, size="large", key_source=source_persons
        )
    road_count = F.zeroifnull("road_count").alias("road_count")
    return persons.select(
        PERSON_ID_COL,
        ACCIDENT_ID_COL,
        VEHICLE_ID_COL,
        "catu",
        "grav",
        "an",
        "dep",
        "atm",
        "catv",
        road_count,
        "catr",
    )


def accident_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate injury severity by area type, main road category and vehicle category.

    Persons are pre-aggregated before each join, first by vehicle and then by accident and vehicle
    category. This avoids join skew from high-occupancy vehicles and accidents with many vehicles.
    """
    severity_counts = [
        F.count_if(F.col("grav") == code).alias(name)
        for name, code in SEVERITIES.items()
    ]
    sums = [F.sum(name).alias(name) for name in (*SEVERITIES, "persons")]
    crosstab = (
        read_persons(spark, data_dir, VEHICLE_ID_COL, "grav")
        .groupBy(ACCIDENT_ID_COL, VEHICLE_ID_COL)
        .agg(*severity_counts, F.count("*").alias("persons"))
        .join(
            read_vehicles(spark, data_dir, recorded("catv")),
            [ACCIDENT_ID_COL, VEHICLE_ID_COL],
            "left",
        )
        .groupBy(ACCIDENT_ID_COL, "catv")
        .agg(*sums)
        .join(read_accidents(spark, data_dir, recorded("agglo")), ACCIDENT_ID_COL)
        .join(read_roads(spark, data_dir), ACCIDENT_ID_COL, "left")
        .groupBy("agglo", "catr", "catv")
        .agg(*sums)
    )
    unknown_count = (F.col("persons") - sum(map(F.col, SEVERITIES))).alias(
        "unknown_severity"
    )
    return crosstab.select(
        "agglo", "catr", "catv", *SEVERITIES, unknown_count, "persons"
    )
