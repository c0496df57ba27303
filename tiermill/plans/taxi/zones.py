"""Trip and revenue reports by pickup zone, borough and route.

Trips are aggregated by zone before the lookup join, so the joins process one row per zone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.numbers import money_sum, round_half_up, rounded_mean
from tiermill.operators.comparison import assert_same_rows
from tiermill.operators.joins import LookupSize, join_lookup
from tiermill.operators.ranking import top_k
from tiermill.operators.series import percent_of_group
from tiermill.plans.taxi.data import (
    DROPOFF_ZONE_COL,
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
    read_zone_names,
)
from tiermill.plans.taxi.measures import (
    billed,
    trip_duration_minutes,
    occupied_fare,
    plausible,
    roll_up,
    totals_by,
    trips_and_revenue,
)

log = logging.getLogger(__name__)


def zone_statistics(trips: DataFrame, zone_names: DataFrame) -> DataFrame:
    """Return the count, revenue, mean tip and mean duration of plausible trips per pickup zone."""
    zone_stats = (
        trips.where(plausible())
        .groupBy(PICKUP_ZONE_COL)
        .agg(
            *trips_and_revenue(),
            rounded_mean("tip_amount").alias("mean_tip"),
            rounded_mean(round_half_up(trip_duration_minutes(), 1), decimals=1).alias(
                "mean_minutes"
            ),
        )
    )
    return _join_zone_names(zone_stats, zone_names, "left")


def zone_revenue_top10(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None, top: int = 10
) -> DataFrame:
    """Return the top pickup zones by revenue from plausible trips."""
    trips = read_trips(spark, data_dir)
    log.info("%d raw trips", trips.count())
    zone_stats = zone_statistics(trips, read_zone_names(spark, data_dir, zones_csv))
    return top_k(
        zone_stats,
        [F.desc_nulls_last("revenue"), F.asc_nulls_last(PICKUP_ZONE_COL)],
        top,
    )


def best_tipping_zones(
    spark: SparkSession,
    data_dir: str,
    zones_csv: str | None = None,
    min_trips: int = 1000,
    top: int = 10,
) -> DataFrame:
    """Return the top pickup zones by mean tip, among those with at least ``min_trips`` trips."""
    zone_names = read_zone_names(spark, data_dir, zones_csv)
    eligible_zones = zone_statistics(read_trips(spark, data_dir), zone_names).where(
        F.col("trips") >= min_trips
    )
    return top_k(
        eligible_zones,
        [F.desc_nulls_last("mean_tip"), F.asc_nulls_last(PICKUP_ZONE_COL)],
        top,
    )


def zone_activity_report(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Report trip count, revenue and mean distance, fare and tip per pickup zone in the lookup."""
    zone_stats = (
        read_trips(spark, data_dir)
        .where(occupied_fare())
        .groupBy(PICKUP_ZONE_COL)
        .agg(
            F.count("*").alias("trips"),
            rounded_mean("trip_distance").alias("mean_distance"),
            rounded_mean("fare_amount").alias("mean_fare"),
            rounded_mean("tip_amount").alias("mean_tip"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    return _join_zone_names(
        zone_stats, read_zone_names(spark, data_dir, zones_csv), "inner"
    )


def borough_revenue(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Return the count and revenue of occupied, paid trips per borough, excluding unmatched zones."""
    zone_totals = totals_by(
        read_trips(spark, data_dir).where(occupied_fare()), PICKUP_ZONE_COL
    )
    return roll_up(
        zone_totals.join(read_zone_names(spark, data_dir, zones_csv), PICKUP_ZONE_COL),
        "borough",
    )


def unmatched_pickup_zones(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Return zone IDs missing from the lookup, with the totals that inner-join reports exclude."""
    zone_totals = totals_by(
        read_trips(spark, data_dir).where(occupied_fare()), PICKUP_ZONE_COL
    )
    return zone_totals.join(
        read_zone_names(spark, data_dir, zones_csv), PICKUP_ZONE_COL, "left_anti"
    )


def borough_trip_totals(
    spark: SparkSession,
    data_dir: str,
    zones_csv: str | None = None,
    lookup_size: LookupSize = "small",
) -> DataFrame:
    """Aggregate all raw trips by borough, checking that broadcast and shuffle joins agree.

    Trips with no known borough are grouped into one row, so the counts sum to the source row count.
    """
    zone_totals = scratch.materialize(
        totals_by(read_trips(spark, data_dir), PICKUP_ZONE_COL), "zone-totals"
    )
    zone_names = read_zone_names(spark, data_dir, zones_csv)
    borough_totals = {
        size: roll_up(
            join_lookup(zone_totals, zone_names, [PICKUP_ZONE_COL], size=size),
            "borough",
        )
        for size in ("small", "large")
    }
    assert_same_rows(
        borough_totals["small"],
        borough_totals["large"],
        "the broadcast and the shuffled join",
    )
    return borough_totals[lookup_size]


def zone_coverage(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Reconcile pickup zone IDs, marking each as present in the trips, the lookup or both."""
    trip_counts = read_trips(spark, data_dir).groupBy(PICKUP_ZONE_COL).count()
    zone_names = read_zone_names(spark, data_dir, zones_csv).withColumn(
        "listed", F.lit(True)
    )
    presence = (
        F.when(F.col("count").isNull(), "lookup_only")
        .when(F.col("listed"), "both")
        .otherwise("trips_only")
    )
    return trip_counts.join(zone_names, PICKUP_ZONE_COL, "full").select(
        F.col(PICKUP_ZONE_COL).alias("zone_id"),
        presence.alias("presence"),
        "borough",
        "zone_name",
        F.zeroifnull("count").alias("trips"),
    )


def zone_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of destinations, active days and amounts per pickup zone."""
    return (
        read_trips(spark, data_dir)
        .groupBy(PICKUP_ZONE_COL)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct(DROPOFF_ZONE_COL).alias("destinations"),
            F.count_distinct(F.to_date(PICKUP_TIME_COL)).alias("active_days"),
            F.count_distinct("total_amount").alias("distinct_totals"),
        )
    )


def top_routes(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None, top: int = 10
) -> DataFrame:
    """Return the top zone-to-zone routes by trip count, with zone names where available."""
    trips = read_trips(spark, data_dir)
    valid_trips = trips.where(
        F.col(PICKUP_ZONE_COL).isNotNull() & F.col(DROPOFF_ZONE_COL).isNotNull()
    )
    busiest_routes = top_k(
        totals_by(valid_trips, PICKUP_ZONE_COL, DROPOFF_ZONE_COL),
        [F.desc("trips"), PICKUP_ZONE_COL, DROPOFF_ZONE_COL],
        top,
    )
    pickup_lookup, dropoff_lookup = _pickup_and_dropoff_lookups(
        read_zone_names(spark, data_dir, zones_csv)
    )
    enriched = busiest_routes.join(pickup_lookup, PICKUP_ZONE_COL, "left").join(
        dropoff_lookup, DROPOFF_ZONE_COL, "left"
    )
    return enriched.select(
        "place",
        PICKUP_ZONE_COL,
        DROPOFF_ZONE_COL,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    ).orderBy("place")


def borough_flows(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Aggregate billed trips by borough pair, with each pair's share of its pickup borough's trips."""
    route_totals = totals_by(
        read_trips(spark, data_dir).where(billed()), PICKUP_ZONE_COL, DROPOFF_ZONE_COL
    )
    pickup_lookup, dropoff_lookup = _pickup_and_dropoff_lookups(
        read_zone_names(spark, data_dir, zones_csv)
    )
    enriched = route_totals.join(pickup_lookup, PICKUP_ZONE_COL, "left").join(
        dropoff_lookup, DROPOFF_ZONE_COL, "left"
    )
    flows = roll_up(enriched, "pickup_borough", "dropoff_borough")
    return flows.withColumn("share_pct", percent_of_group("trips", ["pickup_borough"]))


def trips_with_zone_names(
    spark: SparkSession,
    data_dir: str,
    zones_csv: str | None = None,
    lookup_size: LookupSize = "small",
) -> DataFrame:
    """Enrich every trip with pickup and drop-off zone names, spreading skewed keys across tasks."""
    trips = read_trips(spark, data_dir).select(
        PICKUP_TIME_COL, PICKUP_ZONE_COL, DROPOFF_ZONE_COL, "total_amount"
    )
    pickup_lookup, dropoff_lookup = _pickup_and_dropoff_lookups(
        read_zone_names(spark, data_dir, zones_csv)
    )
    enriched = join_lookup(trips, pickup_lookup, [PICKUP_ZONE_COL], size=lookup_size)
    enriched = join_lookup(
        enriched, dropoff_lookup, [DROPOFF_ZONE_COL], size=lookup_size, key_source=trips
    )
    return enriched.select(
        *trips.columns,
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def _join_zone_names(
    zone_stats: DataFrame, zone_names: DataFrame, how: str
) -> DataFrame:
    return zone_stats.join(zone_names, PICKUP_ZONE_COL, how).select(
        *zone_names.columns, *zone_stats.columns[1:]
    )


def _pickup_and_dropoff_lookups(zone_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        zone_names.toDF(PICKUP_ZONE_COL, "pickup_borough", "pickup_zone"),
        zone_names.toDF(DROPOFF_ZONE_COL, "dropoff_borough", "dropoff_zone"),
    )
