"""Hourly, daily and monthly trip and revenue trends. Window functions run only on aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import money_sum, percent, round_half_up, to_minor_units
from tiermill.functions.times import month_start
from tiermill.operators.series import (
    trailing_days_window,
    trailing_rows_window,
    moving_average,
    previous_period_value,
    percent_of_group,
    prior_year_value,
)
from tiermill.plans.taxi.data import (
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
    read_zone_names,
)
from tiermill.plans.taxi.measures import (
    billed,
    is_in_file_month,
    trip_duration_minutes,
    is_valid_duration,
    totals_by,
    trips_and_revenue,
)

PICKUP_DAY_COL = "pickup_day"


def daily_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Return trip count and revenue per key and pickup date. Days without trips are omitted."""
    return totals_by(trips, *keys, F.to_date(PICKUP_TIME_COL).alias(PICKUP_DAY_COL))


def daily_revenue_moving_average(
    spark: SparkSession, data_dir: str, rows: int = 7
) -> DataFrame:
    """Compute a moving average of billed revenue over ``rows`` observed days, ignoring date gaps."""
    daily = daily_totals(read_trips(spark, data_dir).where(billed()))
    moving_avg = moving_average("revenue", trailing_rows_window(rows, PICKUP_DAY_COL))
    return daily.select(PICKUP_DAY_COL, "revenue", moving_avg.alias(f"mean_{rows}"))


def daily_revenue_trend(spark: SparkSession, data_dir: str, rows: int = 7) -> DataFrame:
    """Return daily totals, the revenue change from the previous observed day and a moving average.

    Trips dated outside their file's month are excluded because they would add nearly empty days.
    """
    daily = daily_totals(
        read_trips(spark, data_dir).where(billed() & is_in_file_month())
    )
    previous_cents = to_minor_units("previous_revenue")
    change_cents = to_minor_units("revenue") - previous_cents
    return daily.withColumn(
        "previous_revenue", previous_period_value("revenue", PICKUP_DAY_COL)
    ).withColumns(
        {
            "revenue_change": change_cents / 100,
            "change_pct": round_half_up(percent(change_cents, previous_cents), 1),
            f"mean_{rows}": moving_average(
                "revenue", trailing_rows_window(rows, PICKUP_DAY_COL)
            ),
        }
    )


def zone_calendar_moving_average(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute each zone's calendar-day moving average of revenue, without zero-filling missing days."""
    trips = read_trips(spark, data_dir).where(
        billed() & F.col(PICKUP_TIME_COL).isNotNull()
    )
    window = trailing_days_window(days, PICKUP_DAY_COL, [PICKUP_ZONE_COL])
    return daily_totals(trips, PICKUP_ZONE_COL).select(
        PICKUP_ZONE_COL,
        PICKUP_DAY_COL,
        "revenue",
        F.count("*").over(window).cast("int").alias("days_in_frame"),
        moving_average("revenue", window).alias(f"mean_{days}_days"),
    )


def borough_year_over_year(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Compare monthly trip counts per borough year over year, and report congestion fees.

    Comparing the same month removes seasonality from the effect of the fee introduced in 2025.
    """
    trips = read_trips(spark, data_dir).where(billed() & is_in_file_month())
    monthly_totals = (
        trips.groupBy(PICKUP_ZONE_COL, "file_month")
        .agg(
            *trips_and_revenue(),
            money_sum("cbd_congestion_fee").alias("congestion_fees"),
        )
        .join(read_zone_names(spark, data_dir, zones_csv), PICKUP_ZONE_COL, "left")
        .groupBy("borough", month_start("file_month").alias("pickup_month"))
        .agg(
            F.sum("trips").alias("trips"),
            *(money_sum(name).alias(name) for name in ("revenue", "congestion_fees")),
        )
    )
    prior_year_trips = prior_year_value("trips", "pickup_month", ["borough"])
    change_pct = percent(
        F.col("trips") - F.col("trips_year_before"), "trips_year_before"
    )
    return monthly_totals.withColumn("trips_year_before", prior_year_trips).withColumn(
        "change_pct", change_pct
    )


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed trip count, revenue and revenue share per hour of day."""
    trips = read_trips(spark, data_dir).where(
        billed() & F.col(PICKUP_TIME_COL).isNotNull()
    )
    hourly_totals = totals_by(trips, F.hour(PICKUP_TIME_COL).alias("pickup_hour"))
    return hourly_totals.withColumn(
        "share_pct", percent_of_group(to_minor_units("revenue"))
    )


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration for each day of the week, from Sunday (1) to Saturday (7)."""
    return (
        read_trips(spark, data_dir)
        .where(is_valid_duration(trip_duration_minutes()))
        .groupBy(F.dayofweek(PICKUP_TIME_COL).alias("weekday_no"))
        .agg(
            F.count("*").alias("trips"),
            F.avg(trip_duration_minutes()).alias("mean_minutes"),
        )
    )
