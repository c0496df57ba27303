"""Structured Streaming jobs over Parquet trip files that land in a watched directory.

Each call resumes from the checkpoint under ``target``, processes any new files and returns the
cumulative result. Run it on a schedule, or pass ``follow_seconds`` to keep polling for files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.times import month_start
from tiermill.operators.joins import join_lookup
from tiermill.plans.taxi.data import (
    FILE_MONTH_PATTERN,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    PICKUP_ZONE_COL,
    as_pickup_zones,
    read_zone_csv,
)
from tiermill.plans.taxi.measures import streamed, totals_by, trips_and_revenue
from tiermill.streaming.event_time import windowed_totals
from tiermill.streaming.runner import read_file_stream
from tiermill.streaming.sinks import append_rows, publish_changes, publish_snapshot


def stream_borough_revenue(
    spark: SparkSession,
    watched: str,
    zones_csv: str,
    target: str,
    files_per_batch: int = 1,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Maintain trip count and revenue per borough, publishing a full snapshot after each batch."""
    trips_with_zones = _with_zone_names(
        _read_trip_stream(spark, watched, files_per_batch), zones_csv
    )
    return publish_snapshot(
        totals_by(trips_with_zones, "borough"), target, follow_seconds
    )


def stream_zone_updates(
    spark: SparkSession,
    watched: str,
    target: str,
    files_per_batch: int | None = None,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Maintain trip count and revenue per pickup zone, emitting only the zones each batch updates."""
    totals = totals_by(
        _read_trip_stream(spark, watched, files_per_batch), PICKUP_ZONE_COL
    )
    return publish_changes(totals, [PICKUP_ZONE_COL], target, follow_seconds).drop(
        "batch_id"
    )


def stream_enrich_append(
    spark: SparkSession,
    watched: str,
    zones_csv: str,
    target: str,
    files_per_batch: int | None = None,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Enrich incoming trips with zone names and append each exactly once to a Parquet table."""
    trips_with_zones = _with_zone_names(
        _read_trip_stream(spark, watched, files_per_batch), zones_csv
    )
    enriched = trips_with_zones.select(
        PICKUP_TIME_COL, PICKUP_ZONE_COL, "total_amount", "borough", "zone_name"
    )
    return append_rows(enriched, target, follow_seconds)


def stream_hourly_revenue(
    spark: SparkSession,
    watched: str,
    target: str,
    delay: str = "2 hours",
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate trips by pickup hour and zone, appending each window after the watermark ``delay``.

    Late trips for a closed window are dropped. Rows within a month are unordered, so each month
    must arrive in one batch: run this job only after a delivery has fully landed. Pickups dated
    after their file's month are treated as clock errors and filtered out.

    ``state_partitions`` is fixed on the first run and defaults to the cluster's core count then.
    """
    trips = _read_trip_stream(spark, watched, files_per_batch=None)
    valid_trips = trips.where(
        month_start(PICKUP_TIME_COL) <= month_start(_resolve_file_month())
    )
    hourly_totals = windowed_totals(
        valid_trips,
        PICKUP_TIME_COL,
        "1 hour",
        delay,
        [PICKUP_ZONE_COL],
        *trips_and_revenue(),
    )
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    return append_rows(hourly_totals, target, state_partitions=num_partitions)


def _read_trip_stream(
    spark: SparkSession, watched: str, files_per_batch: int | None
) -> DataFrame:
    trips = read_file_stream(
        spark, watched, f"{TRIP_SCHEMA}, file_month string", files_per_batch
    )
    return trips.where(streamed())


def _resolve_file_month() -> Column:
    """Return ``file_month``, falling back to the month in the file name if the column is missing."""
    file_name = F.col("_metadata.file_name")
    missing_month_error = F.raise_error(
        F.format_string("%s does not name the month of its trips", file_name)
    )
    return F.coalesce(
        "file_month",
        F.regexp_substr(file_name, F.lit(FILE_MONTH_PATTERN)),
        missing_month_error,
    )


def _with_zone_names(trips: DataFrame, zones_csv: str) -> DataFrame:
    return join_lookup(
        trips,
        as_pickup_zones(read_zone_csv(trips.sparkSession, zones_csv)),
        [PICKUP_ZONE_COL],
    )
