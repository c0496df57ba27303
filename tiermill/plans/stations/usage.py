"""Station usage metrics over time, to help operators rebalance bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.numbers import percent
from tiermill.functions.times import epoch_to_utc_hour
from tiermill.operators.cleaning import deduplicate_by_key
from tiermill.operators.ordered import lead_value, scan_groups
from tiermill.plans.stations.feeds import (
    STATION_ID_COL,
    read_status_polls,
    parse_status_reports,
)


def get_distinct_readings(polls: DataFrame) -> DataFrame:
    """Return ``bikes`` and ``docks`` per station and report time, excluding null bike counts.

    A station that stops updating repeats its report in every poll; only the last version is kept.
    """
    readings = parse_status_reports(polls).select(
        STATION_ID_COL,
        "last_reported",
        "poll_id",
        "entry_no",
        F.col("num_bikes_available").cast("long").alias("bikes"),
        F.col("num_docks_available").alias("docks"),
    )
    valid_readings = readings.where(F.col("bikes").isNotNull())
    deduplicated = deduplicate_by_key(
        valid_readings, [STATION_ID_COL, "last_reported"], ["poll_id", "entry_no"]
    )
    return deduplicated.drop("poll_id", "entry_no")


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bike count and empty and full rates per station and UTC hour of day."""
    return (
        get_distinct_readings(read_status_polls(spark, data_dir))
        .groupBy(
            STATION_ID_COL, epoch_to_utc_hour("last_reported").alias("report_hour")
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("bikes").alias("mean_bikes"),
            percent(F.count_if(F.col("bikes") == 0), F.count("bikes")).alias(
                "empty_pct"
            ),
            percent(F.count_if(F.col("docks") == 0), F.count("docks")).alias(
                "full_pct"
            ),
        )
    )


def station_turnover(
    spark: SparkSession, data_dir: str, long_gap_seconds: int = 3600
) -> DataFrame:
    """Estimate bikes taken from and returned to each station from the deltas between readings.

    All pairs of consecutive readings are included. The results are lower bounds, because rentals
    and returns between two readings cancel out. ``long_gaps`` indicates their reliability: it
    counts the pairs that are more than ``long_gap_seconds`` apart.
    """
    readings = get_distinct_readings(read_status_polls(spark, data_dir)).drop("docks")
    reading_pairs = scan_groups(
        scratch.materialize(readings, "readings"),
        [STATION_ID_COL],
        ["last_reported"],
        next_time=lead_value("last_reported"),
        next_bikes=lead_value("bikes"),
    )
    gap_seconds = F.col("next_time") - F.col("last_reported")
    bike_delta = F.col("next_bikes") - F.col("bikes")
    return reading_pairs.groupBy(STATION_ID_COL).agg(
        F.count("*").alias("readings"),
        F.sum(F.zeroifnull(gap_seconds)).alias("observed_seconds"),
        F.sum(F.greatest(-bike_delta, F.lit(0))).alias("bikes_taken"),
        F.sum(F.greatest(bike_delta, F.lit(0))).alias("bikes_returned"),
        F.count_if(gap_seconds > long_gap_seconds).alias("long_gaps"),
    )
