"""Trip duration, distance, occupancy and price metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import (
    bucketize,
    round_half_up,
    unit_price,
    to_minor_units,
)
from tiermill.operators.profiling import aggregate_with_labels
from tiermill.operators.ranking import rows_with_max
from tiermill.plans.taxi.data import (
    DROPOFF_ZONE_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
)
from tiermill.plans.taxi.measures import (
    billed,
    fare_per_km,
    trip_distance_km,
    trip_duration_minutes,
    occupied_fare,
    occupied_total,
    plausible,
    timed,
)

# Distance bucket labels: short and medium trips with their upper bounds in km, then long trips.
LENGTH_BOUNDS_KM = {"courte": 2, "moyenne": 8}
LONG_TRIP = "longue"


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, price per km and tip percentage for trips that pass ``occupied_fare``.

    The tip percentage is relative to the total amount, not the fare. Values are not rounded.
    """
    return (
        read_trips(spark, data_dir)
        .where(occupied_fare())
        .select(
            PICKUP_TIME_COL,
            DROPOFF_TIME_COL,
            "passenger_count",
            "trip_distance",
            F.col(PICKUP_ZONE_COL).alias("pickup_location"),
            F.col(DROPOFF_ZONE_COL).alias("dropoff_location"),
            "fare_amount",
            "tip_amount",
            "total_amount",
            trip_duration_minutes().alias("duration_minutes"),
            fare_per_km().alias("price_per_km"),
            (F.try_divide("tip_amount", "total_amount") * 100).alias("tip_percentage"),
        )
    )


def trip_length_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, medium and long trips before and after cleaning, with their mean price per km.

    Trips with a null distance count as long before cleaning and are always dropped by it.
    """
    distance_km = round_half_up(trip_distance_km(), 2)
    clean_price = F.when(
        plausible(), to_minor_units(unit_price("fare_amount", distance_km, 2))
    )
    return (
        read_trips(spark, data_dir)
        .groupBy(
            bucketize(distance_km, LENGTH_BOUNDS_KM, otherwise=LONG_TRIP).alias(
                "category"
            )
        )
        .agg(
            F.count("*").alias("raw_trips"),
            F.count(clean_price).alias("clean_trips"),
            (F.avg(clean_price) / 100).alias("mean_price_per_km"),
        )
    )


def cleaned_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration and price metrics for the ``timed`` and ``billed`` rule sets.

    Each rule set is projected once as a struct column and all metrics are aggregated in a single
    scan, so nothing needs to be cached or unpersisted.
    """

    def build_measures_struct(rule: Column, price: Column) -> Column:
        return F.when(
            rule,
            F.struct(trip_duration_minutes().alias("minutes"), price.alias("price")),
        )

    measures = read_trips(spark, data_dir).select(
        build_measures_struct(timed(), fare_per_km()).alias("timed"),
        build_measures_struct(billed(), fare_per_km(2)).alias("billed"),
    )
    aggregations = {
        name: {
            "trips": F.count(name),
            "mean_minutes": F.avg(f"{name}.minutes"),
            "max_minutes": F.max(f"{name}.minutes"),
            "mean_price_per_km": F.avg(f"{name}.price"),
        }
        for name in measures.columns
    }
    return aggregate_with_labels(measures, "rule_set", aggregations)


def passenger_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per non-null passenger count, sorted by passenger count."""
    trips = read_trips(spark, data_dir).where(F.col("passenger_count").isNotNull())
    histogram = trips.groupBy("passenger_count").agg(F.count("*").alias("trips"))
    return histogram.orderBy("passenger_count")


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest valid trip by distance and its total amount, including ties."""
    valid_trips = read_trips(spark, data_dir).where(occupied_total())
    details = valid_trips.select(
        "trip_distance",
        "total_amount",
        PICKUP_TIME_COL,
        PICKUP_ZONE_COL,
        DROPOFF_ZONE_COL,
    )
    return rows_with_max(details, "trip_distance")
