"""Reports on accident timing, location and casualties.

Persons are aggregated per accident before the join, so an accident with many persons contributes
only a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import bucketize, percent
from tiermill.functions.parsing import parse_decimal_comma, parse_minute_of_day
from tiermill.operators.series import previous_period_value, rank_by, percent_of_group
from tiermill.plans.accidents.data import (
    ACCIDENT_ID_COL,
    SEVERITIES,
    accident_date,
    department,
    read_accidents,
    read_persons,
    recorded,
)

# Maps each age band to its exclusive upper bound.
AGE_BANDS = {"0-17": 18, "18-24": 25, "25-44": 45, "45-64": 65, "65-110": 111}


def persons_by_severity(
    accidents: DataFrame, persons: DataFrame, group_col: str
) -> DataFrame:
    """Count distinct persons by ``grav`` and an accident column, excluding unmatched persons."""
    per_accident = persons.groupBy(ACCIDENT_ID_COL, "grav").count()
    matched = per_accident.join(
        accidents.select(ACCIDENT_ID_COL, group_col), ACCIDENT_ID_COL
    )
    return matched.groupBy(group_col, "grav").agg(F.sum("count").alias("persons"))


def count_casualties_by(
    accidents: DataFrame, persons: DataFrame, *group_cols: str
) -> DataFrame:
    """Count distinct accidents, ``persons`` and ``killed``, grouped by accident columns."""
    was_killed = F.col("grav") == SEVERITIES["killed"]
    person_counts = persons.groupBy(ACCIDENT_ID_COL).agg(
        F.count("*").alias("persons"), F.count_if(was_killed).alias("killed")
    )
    return (
        accidents.join(person_counts, ACCIDENT_ID_COL, "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("accident_count"),
            F.zeroifnull(F.sum("persons")).alias("persons"),
            F.zeroifnull(F.sum("killed")).alias("killed"),
        )
    )


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of persons by injury severity for each weather condition."""
    accidents = read_accidents(spark, data_dir, recorded("atm"))
    persons = read_persons(spark, data_dir, recorded("grav"))
    counts = persons_by_severity(accidents, persons, "atm")
    return counts.withColumn("share_pct", percent_of_group("persons", ["atm"]))


def accidents_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by weekday (Sunday = 1) and hour; unparseable values become null."""
    weekday = F.dayofweek(accident_date()).alias("weekday_no")
    hour = (parse_minute_of_day("hrmn") / 60).cast("int").alias("accident_hour")
    accidents = read_accidents(spark, data_dir, weekday, hour)
    return accidents.groupBy("weekday_no", "accident_hour").agg(
        F.count("*").alias("accident_count")
    )


def accidents_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents, persons and deaths per year, with the year-over-year change in accidents."""
    accidents = read_accidents(spark, data_dir, "an").where(F.col("an").isNotNull())
    yearly_counts = count_casualties_by(
        accidents, read_persons(spark, data_dir, "grav"), "an"
    )
    prior_year_count = F.when(
        previous_period_value("an", "an") + 1 == F.col("an"),
        previous_period_value("accident_count", "an"),
    )
    change_pct = percent(
        F.col("accident_count") - F.col("previous_count"), "previous_count"
    )
    return yearly_counts.withColumn("previous_count", prior_year_count).withColumn(
        "change_pct", change_pct
    )


def department_accident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by accident count and add their percentage of the total."""
    counts = (
        read_accidents(spark, data_dir, department().alias("department"))
        .where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count("*").alias("accident_count"))
    )
    return counts.withColumns(
        {
            "rank_no": rank_by("accident_count"),
            "share_pct": percent_of_group("accident_count"),
        }
    )


def accident_grid_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4
) -> DataFrame:
    """Count accidents, persons and deaths per grid cell, keyed by its south-west corner.

    Accidents without valid coordinates, including the placeholder (0, 0), are grouped into one row
    with null corner coordinates, so the totals cover every accident.
    """
    lat = parse_decimal_comma("lat")
    lon = parse_decimal_comma("lon")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    corner_cols = [
        F.when(
            has_valid_coords, F.floor(degrees * cells_per_degree) / cells_per_degree
        ).alias(name)
        for name, degrees in (("south", lat), ("west", lon))
    ]
    accidents = read_accidents(spark, data_dir, *corner_cols)
    return count_casualties_by(
        accidents, read_persons(spark, data_dir, "grav"), "south", "west"
    )


def road_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons by road user category, age band and severity, with percentages by severity.

    The age band is ``unknown`` if the age is out of range or the birth year or accident is missing.
    """
    age = F.col("an").cast("long") - F.col("an_nais")
    age_band = bucketize(F.when(age >= 0, age), AGE_BANDS, otherwise="unknown")
    profiles = (
        read_persons(spark, data_dir, recorded("catu"), recorded("grav"), "an_nais")
        .groupBy(ACCIDENT_ID_COL, "catu", "grav", "an_nais")
        .count()
        .join(read_accidents(spark, data_dir, "an"), ACCIDENT_ID_COL, "left")
        .groupBy("catu", age_band.alias("age_band"), "grav")
        .agg(F.sum("count").alias("persons"))
    )
    return profiles.withColumn(
        "share_pct", percent_of_group("persons", ["catu", "age_band"])
    )
