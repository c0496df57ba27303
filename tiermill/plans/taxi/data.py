"""Readers for ``taxi_trips`` (one row per trip, no primary key) and the ``taxi_zones`` lookup.

Timestamps are local time without a time zone. Distances (miles) and amounts (dollars) have at most
two decimal places.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.cleaning import lowercase_column_names
from tiermill.operators.layout import union_all
from tiermill.session import run_concurrently
from tiermill.sources.delimited import read_csv_inferred
from tiermill.sources.mapped import Source, read_paths
from tiermill.sources.storage import require_paths
from tiermill.sources.tables import read_table

PICKUP_TIME_COL = "tpep_pickup_datetime"
DROPOFF_TIME_COL = "tpep_dropoff_datetime"
PICKUP_ZONE_COL = "pulocationid"
DROPOFF_ZONE_COL = "dolocationid"
CONGESTION_FEE_COL = "cbd_congestion_fee"

# Schema of a monthly file. The last column is missing before 2025 and is read as null.
TRIP_SCHEMA = """
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int,
    trip_distance double, pulocationid bigint, dolocationid bigint, payment_type int,
    fare_amount double, tip_amount double, total_amount double, cbd_congestion_fee double
"""

# Matches ``yyyy-MM`` in a file name, but not inside the UUID of a Spark part file.
FILE_MONTH_PATTERN = r"(?<!\d)\d{4}-\d{2}(?![0-9a-f])"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table, where ``file_month`` is the month of each row's source file."""
    return read_table(spark, data_dir, "taxi_trips")


def monthly_deliveries(spark: SparkSession, pattern: str) -> dict[str, DataFrame]:
    """Read files matching a glob such as ``trips_*`` into one DataFrame per month, oldest first.

    Files are read as Parquet unless their name indicates CSV, and are conformed to ``TRIP_SCHEMA``
    regardless of column order, case and numeric types. ``file_month`` is the last ``yyyy-MM`` in
    the path.
    """
    paths = defaultdict(list)
    for path in require_paths(spark, pattern):
        months = re.findall(FILE_MONTH_PATTERN, path)
        if not months:
            raise ValueError(f"{path} does not name the month of its trips")
        paths[months[-1]].append(path)

    def read_month(month: str) -> DataFrame:
        source = Source(pattern, multiline=False)
        trips = read_paths(
            spark, paths[month], source, TRIP_SCHEMA, optional=[CONGESTION_FEE_COL]
        )
        return trips.withColumn("file_month", F.lit(month))

    return dict(zip(sorted(paths), run_concurrently(spark, read_month, sorted(paths))))


def read_monthly_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Union all :func:`monthly_deliveries`. Filtering on ``file_month`` prunes the other files."""
    return union_all(monthly_deliveries(spark, pattern).values())


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV with schema inference, accepting ``Zone`` for ``zone_name``."""
    zones = read_csv_inferred(
        spark, path, as_text=["borough", "zone", "zone_name", "service_zone"]
    )
    zones = lowercase_column_names(zones).withColumnRenamed("zone", "zone_name")
    return zones.withColumn("locationid", F.col("locationid").cast("long"))


def read_zone_names(
    spark: SparkSession, data_dir: str, zones_csv: str | None = None
) -> DataFrame:
    """Read pickup zone names from ``zones_csv`` if given, otherwise from ``taxi_zones``."""
    if zones_csv:
        return as_pickup_zones(read_zone_csv(spark, zones_csv))
    return as_pickup_zones(read_table(spark, data_dir, "taxi_zones"))


def as_pickup_zones(zones: DataFrame) -> DataFrame:
    """Select ``borough`` and ``zone_name``, aliasing ``locationid`` to the pickup zone join key."""
    return zones.select(
        F.col("locationid").alias(PICKUP_ZONE_COL), "borough", "zone_name"
    )
