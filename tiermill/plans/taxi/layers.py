"""End-to-end pipeline for monthly trip files across the raw, clean and results layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.series import previous_period_value
from tiermill.plans.layers import LayerWriter, union_reports
from tiermill.plans.taxi.data import (
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    as_pickup_zones,
    read_monthly_files,
    read_zone_csv,
)
from tiermill.plans.taxi.measures import (
    trip_duration_minutes,
    roll_up,
    is_valid_duration,
    totals_by,
)
from tiermill.plans.taxi.trends import PICKUP_DAY_COL, daily_totals


def clean_trips(raw: DataFrame) -> DataFrame:
    """Drop refunds, invalid distances or durations and duplicates, and add ``duration_minutes``."""
    is_valid = (
        (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") > 0)
        & is_valid_duration(trip_duration_minutes())
    )
    return (
        raw.where(is_valid)
        .distinct()
        .withColumn("duration_minutes", trip_duration_minutes())
    )


def build_trip_reports(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Aggregate trips and revenue by hour, by borough, and by day with previous-day revenue."""
    hourly_totals = totals_by(trips, F.hour(PICKUP_TIME_COL).alias("pickup_hour"))
    zone_totals = totals_by(trips, PICKUP_ZONE_COL).join(
        as_pickup_zones(zones), PICKUP_ZONE_COL, "left"
    )
    return {
        "hour": hourly_totals.withColumn(
            "pickup_hour", F.format_string("%02d", "pickup_hour")
        ),
        "borough": roll_up(zone_totals, "borough"),
        "day": daily_totals(trips).withColumn(
            "previous_revenue", previous_period_value("revenue", PICKUP_DAY_COL)
        ),
    }


def trip_layers_end_to_end(
    spark: SparkSession, pattern: str, zones_csv: str, target: str
) -> DataFrame:
    """Load monthly trip files into the clean layer and write hourly, borough and daily reports."""
    writer = LayerWriter(target)
    raw = read_monthly_files(spark, pattern)
    zones = read_zone_csv(spark, zones_csv)
    trips = writer.write_clean("trips", raw, clean_trips(raw))
    return union_reports(writer.write_results(build_trip_reports(trips, zones)))
