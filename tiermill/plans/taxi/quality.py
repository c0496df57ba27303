"""Profiling, data quality checks and cleaning for trip data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.numbers import to_minor_units
from tiermill.functions.predicates import all_positive
from tiermill.functions.times import month_start
from tiermill.operators.cleaning import get_rejected_rows, rule_report
from tiermill.operators.joins import join_lookup
from tiermill.operators.ordered import exact_quantiles
from tiermill.operators.profiling import describe, quartile_summary
from tiermill.operators.sampling import sample
from tiermill.plans.taxi.data import PICKUP_TIME_COL, PICKUP_ZONE_COL, read_trips
from tiermill.plans.taxi.measures import RULE_SETS, fare_per_km, occupied_total
from tiermill.sources.tables import stored_row_id

log = logging.getLogger(__name__)

PROFILED_COLUMNS = ("trip_distance", "fare_amount", "total_amount")


def valid_trip_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schema and a preview, and return row counts, mean distance and maximum values.

    The maximum distance and total may come from different trips; see ``longest_trip`` for the cost
    of the longest one.
    """
    trips = read_trips(spark, data_dir)
    log.info(
        "columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in trips.dtypes)
    )
    for row in trips.take(5):
        log.info("preview: %s", row)
    is_valid = occupied_total()
    distance = F.when(is_valid, F.col("trip_distance"))
    return trips.agg(
        F.count("*").alias("raw_trips"),
        F.count_if(is_valid).alias("valid_trips"),
        F.avg(distance).alias("mean_distance"),
        F.max(distance).alias("max_distance"),
        F.max(F.when(is_valid, F.col("total_amount"))).alias("max_total"),
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of the raw distance and amount columns."""
    return describe(read_trips(spark, data_dir), PROFILED_COLUMNS)


def trip_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, quartiles and max of the raw distance and amount columns."""
    return quartile_summary(read_trips(spark, data_dir), PROFILED_COLUMNS)


def trip_rule_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that pass and fail each validation rule set."""
    rules = {name: rule() for name, rule in RULE_SETS.items()}
    return rule_report(read_trips(spark, data_dir), rules)


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips rejected by the passenger, distance or fare checks.

    Checks that evaluate to false are distinguished from those that evaluate to null.
    """
    trips = read_trips(spark, data_dir).select(
        PICKUP_TIME_COL,
        PICKUP_ZONE_COL,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "file_month",
    )
    checks = {
        "no_passenger": all_positive("passenger_count"),
        "no_distance": all_positive("trip_distance"),
        "no_fare": all_positive("fare_amount"),
    }
    return get_rejected_rows(trips, checks)


def trip_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the misdated and duplicate rows in each monthly file.

    ``undated``, ``late`` and ``future_dated`` compare the pickup time with the file's month.
    ``repeated`` counts duplicates within the file, and ``resent`` counts trips that also appear in
    an earlier file.
    """
    trips = read_trips(spark, data_dir)
    pickup_month = month_start(PICKUP_TIME_COL)
    file_month = month_start("file_month")
    timeliness_stats = trips.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        F.count_if(pickup_month.isNull()).alias("undated"),
        F.count_if(pickup_month < file_month).alias("late"),
        F.count_if(pickup_month > file_month).alias("future_dated"),
    )
    # The collected set is bounded at one entry per monthly file, however many duplicates exist.
    duplicate_stats = (
        trips.groupBy(*trips.drop("file_month").columns)
        .agg(F.sort_array(F.collect_set("file_month")).alias("files"))
        .select(F.posexplode("files").alias("earlier_files", "file_month"))
        .groupBy("file_month")
        .agg(
            F.count("*").alias("different"),
            F.count_if(all_positive("earlier_files")).alias("resent"),
        )
    )
    duplicate_count = (F.col("row_count") - F.col("different")).alias("repeated")
    return timeliness_stats.join(duplicate_stats, "file_month").select(
        *timeliness_stats.columns, duplicate_count, "resent"
    )


def trip_dedupe_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across all files, then fill null passenger counts, tips and fees with 0."""
    deduplicated = read_trips(spark, data_dir).drop("file_month").distinct()
    return deduplicated.fillna(
        0, ["passenger_count", "tip_amount", "cbd_congestion_fee"]
    )


def trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Sample trips without replacement. The result is deterministic for the same files and seed."""
    return sample(
        read_trips(spark, data_dir), fraction, stored_row_id("taxi_trips"), seed
    )


def fare_anomalies(
    spark: SparkSession, data_dir: str, spreads: float = 1.5
) -> DataFrame:
    """Return trips whose fare per kilometre is an outlier for their pickup zone.

    An outlier is more than ``spreads`` times the interquartile range (IQR) below the zone's exact
    Q1 or above its Q3. Values are compared in whole cents, so a fare exactly at the threshold is
    not flagged.
    """
    fares = (
        read_trips(spark, data_dir)
        .where(
            F.col(PICKUP_ZONE_COL).isNotNull()
            & all_positive("fare_amount", "trip_distance")
        )
        .select(
            PICKUP_ZONE_COL,
            PICKUP_TIME_COL,
            "trip_distance",
            "fare_amount",
            fare_per_km(2).alias("fare_per_km"),
        )
    )
    quartiles = exact_quantiles(
        fares, [PICKUP_ZONE_COL], "fare_per_km", q25=0.25, q75=0.75
    )
    quartiles = scratch.materialize(quartiles.drop("value_count"), "quartiles")
    joined = join_lookup(fares, quartiles, [PICKUP_ZONE_COL], "inner")
    price = to_minor_units("fare_per_km")
    q25 = to_minor_units("q25")
    q75 = to_minor_units("q75")
    margin = (q75 - q25) * spreads
    direction = F.when(price < q25 - margin, "low").when(price > q75 + margin, "high")
    return joined.withColumn("direction", direction).where(
        F.col("direction").isNotNull()
    )
