"""Trip rankings by amount and time-ordered sequences within each pickup zone.

Trips can be heavily skewed towards one zone, so none of these jobs sorts a zone in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import percent, round_half_up, to_minor_units
from tiermill.functions.times import seconds_between
from tiermill.operators.joins import join_group_aggregates
from tiermill.operators.ordered import (
    lead_value,
    explode_ranks,
    row_number,
    running_sum,
    scan_groups,
    rank_distinct_values,
)
from tiermill.operators.ranking import top_n_per_group
from tiermill.plans.taxi.data import (
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
    read_zone_names,
)
from tiermill.plans.taxi.measures import billed, is_in_file_month


def top_trips_per_zone(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each pickup zone's top billed trips by amount; ties go to the longest, then earliest."""
    trips = read_trips(spark, data_dir).where(billed())
    trip_details = trips.select(
        PICKUP_ZONE_COL, "total_amount", "trip_distance", PICKUP_TIME_COL
    )
    order_by = [
        F.desc("total_amount"),
        F.desc("trip_distance"),
        F.asc_nulls_last(PICKUP_TIME_COL),
    ]
    return top_n_per_group(trip_details, [PICKUP_ZONE_COL], order_by, top)


def top_trips_zone_share(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None, top: int = 3
) -> DataFrame:
    """Return each zone's most expensive trips with their share of the zone's total revenue.

    Both are derived from counts per zone and amount, so the trips are read once and never sorted.
    """
    amount_counts = (
        _read_billed_amounts(spark, data_dir)
        .groupBy(PICKUP_ZONE_COL, "total_amount")
        .count()
    )
    revenue_cents = F.sum(to_minor_units("total_amount") * F.col("count"))
    zone_revenue = amount_counts.groupBy(PICKUP_ZONE_COL).agg(
        (revenue_cents / 100).alias("zone_revenue")
    )
    repeated_amounts = F.array_repeat(
        "total_amount", F.least("count", F.lit(top)).cast("int")
    )
    candidates = amount_counts.select(
        PICKUP_ZONE_COL, F.explode(repeated_amounts).alias("total_amount")
    )
    top_trips = top_n_per_group(
        candidates, [PICKUP_ZONE_COL], [F.desc("total_amount")], top
    )
    share_pct = round_half_up(percent("total_amount", "zone_revenue"), 3).alias(
        "share_pct"
    )
    return (
        join_group_aggregates(top_trips, zone_revenue, [PICKUP_ZONE_COL])
        .join(read_zone_names(spark, data_dir, zones_csv), PICKUP_ZONE_COL, "left")
        .select(
            PICKUP_ZONE_COL,
            "place",
            "borough",
            "zone_name",
            "total_amount",
            "zone_revenue",
            share_pct,
        )
    )


def trip_ranks_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billed trip's row number, rank and dense rank by amount within its zone.

    Amounts have many duplicates, so only their counts are shuffled, then exploded back into rows.
    """
    amounts = _read_billed_amounts(spark, data_dir)
    ranked = explode_ranks(
        rank_distinct_values(
            amounts, [PICKUP_ZONE_COL], "total_amount", greatest_first=True
        )
    )
    return ranked.select(
        PICKUP_ZONE_COL, "total_amount", "row_no", "rank_no", "dense_rank_no"
    )


def zone_next_pickup_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, return the next pickup time in the same zone and the gap in seconds."""
    pickups = (
        read_trips(spark, data_dir).select(PICKUP_ZONE_COL, PICKUP_TIME_COL).dropna()
    )
    with_next_pickup = scan_groups(
        pickups,
        [PICKUP_ZONE_COL],
        [PICKUP_TIME_COL],
        seq_no=row_number(),
        next_pickup=lead_value(PICKUP_TIME_COL),
    )
    gap_seconds = seconds_between(PICKUP_TIME_COL, "next_pickup").alias("gap_seconds")
    return with_next_pickup.select(
        PICKUP_ZONE_COL, "seq_no", PICKUP_TIME_COL, "next_pickup", gap_seconds
    )


def zone_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running revenue total over each pickup zone's trips, exact to the cent."""
    trips = read_trips(spark, data_dir).where(
        billed() & F.col(PICKUP_TIME_COL).isNotNull()
    )
    running_totals = scan_groups(
        trips.select(PICKUP_ZONE_COL, PICKUP_TIME_COL, "total_amount"),
        [PICKUP_ZONE_COL],
        [PICKUP_TIME_COL, "total_amount"],
        seq_no=row_number(),
        cents=running_sum(to_minor_units("total_amount")),
    )
    running_revenue = (F.col("cents") / 100).alias("running_revenue")
    return running_totals.select(
        PICKUP_ZONE_COL, "seq_no", PICKUP_TIME_COL, "total_amount", running_revenue
    )


def _read_billed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, data_dir)
    return trips.where(billed() & is_in_file_month()).select(
        PICKUP_ZONE_COL, "total_amount"
    )
