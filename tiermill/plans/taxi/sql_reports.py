"""Analyst-maintained SQL reports, each validated against its DataFrame equivalent on every run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.numbers import rounded_mean
from tiermill.operators.comparison import assert_same_rows
from tiermill.plans.taxi.data import (
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
    read_zone_names,
)
from tiermill.plans.taxi.measures import CARD_PAYMENT_TYPE, card, totals_by
from tiermill.sources.views import register_views

log = logging.getLogger(__name__)

# Spark SQL over the ``trips`` and ``zones`` views. RINT(amount * 100) converts to whole cents.
CARD_TRIPS_SQL = """
    SELECT tpep_pickup_datetime, trip_distance, total_amount
    FROM trips
    WHERE payment_type = 1 AND total_amount > 0
"""
ZONE_FARES_SQL = """
    SELECT pulocationid, COUNT(*) AS trips, ROUND(AVG(RINT(fare_amount * 100))) / 100 AS mean_fare
    FROM trips
    GROUP BY pulocationid
"""
NAMED_ZONE_TOTALS_SQL = """
    WITH totals AS (
        SELECT pulocationid, COUNT(*) AS trips,
               SUM(CAST(RINT(total_amount * 100) AS BIGINT)) / 100 AS revenue
        FROM trips
        GROUP BY pulocationid
    )
    SELECT pulocationid, borough, zone_name, trips, revenue
    FROM totals LEFT JOIN zones USING (pulocationid)
"""
HOURLY_CARD_TIPS_SQL = """
    SELECT HOUR(tpep_pickup_datetime) AS pickup_hour, COUNT(*) AS trips,
           ROUND(AVG(RINT(tip_amount * 100))) / 100 AS mean_tip
    FROM trips
    WHERE payment_type = 1
    GROUP BY pickup_hour
"""


def sql_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select card trips with a positive total amount using SQL."""
    trips = read_trips(spark, data_dir)
    expected = trips.where(card()).select(
        PICKUP_TIME_COL, "trip_distance", "total_amount"
    )
    return _verify_sql_result(_run_sql(spark, CARD_TRIPS_SQL, trips=trips), expected)


def sql_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean fare per pickup zone using SQL, busiest zone first."""
    trips = read_trips(spark, data_dir)
    expected = trips.groupBy(PICKUP_ZONE_COL).agg(
        F.count("*").alias("trips"), rounded_mean("fare_amount").alias("mean_fare")
    )
    sql_result = scratch.materialize(
        _run_sql(spark, ZONE_FARES_SQL, trips=trips), "zone-fares"
    )
    return _verify_sql_result(sql_result, expected).orderBy(
        F.desc("trips"), PICKUP_ZONE_COL
    )


def sql_named_zone_totals(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Report each pickup zone's name, trip count and revenue using SQL, highest revenue first."""
    trips = read_trips(spark, data_dir)
    zone_names = read_zone_names(spark, data_dir, zones_csv)
    expected = totals_by(trips, PICKUP_ZONE_COL).join(
        zone_names, PICKUP_ZONE_COL, "left"
    )
    sql_result = _run_sql(spark, NAMED_ZONE_TOTALS_SQL, trips=trips, zones=zone_names)
    sql_result = scratch.materialize(sql_result, "zone-totals")
    return _verify_sql_result(sql_result, expected).orderBy(
        F.desc_nulls_last("revenue"), PICKUP_ZONE_COL
    )


def sql_hourly_card_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card trip count and mean tip per hour of day using SQL."""
    trips = read_trips(spark, data_dir)
    expected = (
        trips.where(F.col("payment_type") == CARD_PAYMENT_TYPE)
        .groupBy(F.hour(PICKUP_TIME_COL).alias("pickup_hour"))
        .agg(F.count("*").alias("trips"), rounded_mean("tip_amount").alias("mean_tip"))
    )
    sql_result = scratch.materialize(
        _run_sql(spark, HOURLY_CARD_TIPS_SQL, trips=trips), "hourly-tips"
    )
    return _verify_sql_result(sql_result, expected)


def _run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    log.info("views: %s", ", ".join(register_views(spark, **views)))
    return spark.sql(query)


def _verify_sql_result(sql_result: DataFrame, expected: DataFrame) -> DataFrame:
    assert_same_rows(sql_result, expected, "the SQL and the DataFrame answer")
    return sql_result
