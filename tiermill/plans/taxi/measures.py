"""Trip metrics and named validation rules.

Different analyses need different filters, so there is no single definition of a valid trip. In
every rule, a null value fails any check that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.functions.numbers import money_sum, round_half_up, unit_price
from tiermill.functions.predicates import all_of, in_range, all_positive
from tiermill.functions.times import month_start, seconds_between
from tiermill.plans.taxi.data import DROPOFF_TIME_COL, PICKUP_TIME_COL

KM_PER_MILE = 1.60934
CARD_PAYMENT_TYPE = 1
MAX_DURATION_MINUTES = 180


def trip_duration_minutes() -> Column:
    """Return the unrounded wall-clock duration, which bad timestamps can make zero or negative."""
    return seconds_between(PICKUP_TIME_COL, DROPOFF_TIME_COL) / 60


def trip_distance_km() -> Column:
    """Return the unrounded distance in kilometres."""
    return F.col("trip_distance") * KM_PER_MILE


def fare_per_km(decimals: int | None = None) -> Column:
    """Divide the fare by the unrounded distance in km; null if the distance is zero or null."""
    return unit_price("fare_amount", trip_distance_km(), decimals)


def trips_and_revenue() -> list[Column]:
    """Return the aggregates ``trips`` (row count) and ``revenue`` (sum of totals, to the cent)."""
    return [F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")]


def totals_by(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count ``trips`` and sum ``revenue`` per key, on a batch or streaming DataFrame."""
    return trips.groupBy(*keys).agg(*trips_and_revenue())


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate the output of :func:`totals_by` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), money_sum("revenue").alias("revenue")
    )


def is_valid_duration(duration: Column) -> Column:
    """Check that a duration in minutes is positive and under three hours."""
    return in_range(duration, 0, MAX_DURATION_MINUTES, closed="neither")


def is_in_file_month() -> Column:
    """Match trips picked up in their file's month, excluding late-arriving and misdated rows."""
    return month_start(PICKUP_TIME_COL) == month_start("file_month")


def occupied_fare() -> Column:
    """Match trips with a positive passenger count, distance and fare."""
    return all_positive("passenger_count", "trip_distance", "fare_amount")


def occupied_total() -> Column:
    """Match trips with a positive passenger count, distance and total amount."""
    return all_positive("passenger_count", "trip_distance", "total_amount")


def billed() -> Column:
    """Match trips with a positive total amount and distance, which excludes refunds."""
    return all_positive("total_amount", "trip_distance")


def timed() -> Column:
    """Match trips with a positive fare, distance and duration."""
    return all_positive("fare_amount", "trip_distance", trip_duration_minutes())


def card() -> Column:
    """Match card payments with a positive total. Tips are only recorded for card payments."""
    return (F.col("payment_type") == CARD_PAYMENT_TYPE) & all_positive("total_amount")


def streamed() -> Column:
    """Match trips with a positive fare, the minimal validation used by the streaming jobs."""
    return all_positive("fare_amount")


def short() -> Column:
    """Match trips under two miles."""
    return F.col("trip_distance") < 2


def plausible() -> Column:
    """Match non-refund trips with a valid duration and positive distance, rounded as in reports."""
    return all_of(
        all_positive("trip_distance", round_half_up(trip_distance_km(), 2)),
        F.col("fare_amount") >= 0,
        is_valid_duration(round_half_up(trip_duration_minutes(), 1)),
    )


def trainable() -> Column:
    """Match trips without missing values or outliers that would dominate a least-squares fit."""
    return all_of(
        in_range("fare_amount", 0, 200, closed="neither"),
        in_range("trip_distance", 0, 100, closed="neither"),
        in_range("tip_amount", 0, 100, closed="left"),
        all_positive("passenger_count"),
        F.col("payment_type").isNotNull(),
    )


RULE_SETS = {
    "occupied_fare": occupied_fare,
    "occupied_total": occupied_total,
    "billed": billed,
    "timed": timed,
    "card": card,
    "streamed": streamed,
    "short": short,
    "plausible": plausible,
    "trainable": trainable,
}
