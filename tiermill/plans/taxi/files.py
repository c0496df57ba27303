"""Ingest, partition, compact, convert and export trip files."""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.numbers import money_sum
from tiermill.functions.times import in_period, month_label
from tiermill.operators.layout import compact, in_total_order, union_all, unsplit_files
from tiermill.plans.taxi.data import (
    CONGESTION_FEE_COL,
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    monthly_deliveries,
    read_monthly_files,
    read_trips,
)
from tiermill.plans.taxi.measures import billed, totals_by, trips_and_revenue
from tiermill.session import run_concurrently, get_shuffle_partitions
from tiermill.sources.formats import StoredCopy, write_copies
from tiermill.sources.incremental import replace_deliveries
from tiermill.sources.storage import make_folder, stored_bytes
from tiermill.sources.tables import (
    from_values,
    overwrite,
    read_with_schema,
    table_path,
    try_write,
)

log = logging.getLogger(__name__)

PICKUP_MONTH_COL = "pickup_month"

# Trips outside their file's month are rare, so they use only this fraction of the tasks and files.
_OUT_OF_MONTH_FRACTION = 1 / 16


def trip_monthly_files_merge(spark: SparkSession, pattern: str) -> DataFrame:
    """Union monthly files, allowing for the column added in 2025, and compute totals per file."""
    trips = read_monthly_files(spark, pattern)
    fee = F.col(CONGESTION_FEE_COL)
    return trips.groupBy("file_month").agg(
        *trips_and_revenue(),
        F.count(fee).alias("fee_rows"),
        money_sum(fee).alias("fee_total"),
    )


def trip_file_intake(spark: SparkSession, pattern: str, target: str) -> DataFrame:
    """Ingest monthly files with schema drift into a raw table and return the full table.

    Only those files' month partitions are overwritten. Nothing is written if any file is rejected.
    """
    deliveries = monthly_deliveries(spark, pattern)
    trips = union_all(deliveries.values())
    make_folder(spark, target)
    replace_deliveries(trips, target, ["file_month"], deliveries)
    return read_with_schema(spark, target, trips.schema)


def trip_incremental_load(spark: SparkSession, pattern: str, target: str) -> DataFrame:
    """Load monthly files one at a time into a clean table partitioned by pickup month.

    Each load scans only its own file, once, and writes the deduplicated billed trips. Loads are
    idempotent: reloading a file, even after an interruption or a correction, replaces exactly its
    rows. Returns the full table's trips and revenue per pickup month and file, which reveals
    late-arriving rows.
    """
    batches = {
        month: _prepare_for_load(df)
        for month, df in monthly_deliveries(spark, pattern).items()
    }
    make_folder(spark, target)
    for month, df in batches.items():
        replace_deliveries(df, target, [PICKUP_MONTH_COL, "file_month"], [month])
        log.info("loaded the file of %s", month)
    return totals_by(
        read_with_schema(spark, target, batches[min(batches)].schema),
        PICKUP_MONTH_COL,
        "file_month",
    )


def short_trips_in_period(
    trips: DataFrame, start: str, end: str, below_miles: float
) -> DataFrame:
    """Return the short trips in a period, using partition pruning on pickup month."""
    start_time = datetime.fromisoformat(start)
    end_time = datetime.fromisoformat(end)
    inclusive_end = end_time - timedelta(microseconds=1)
    return trips.where(
        F.col(PICKUP_MONTH_COL).between(
            start_time.isoformat()[:7], inclusive_end.isoformat()[:7]
        )
        & in_period(PICKUP_TIME_COL, start, end)
        & (F.col("trip_distance") < below_miles)
    ).select(
        PICKUP_MONTH_COL,
        PICKUP_TIME_COL,
        PICKUP_ZONE_COL,
        "trip_distance",
        "total_amount",
        "file_month",
    )


def trip_partition_read(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: str = "2024-01-01",
    end: str = "2024-02-01",
    below_miles: float = 2.0,
) -> DataFrame:
    """Write all trips partitioned by pickup month, then read the short ones in ``[start, end)``."""
    trips = read_trips(spark, data_dir).withColumn(
        PICKUP_MONTH_COL, month_label(PICKUP_TIME_COL)
    )
    partitioned = overwrite(
        trips,
        target or scratch.new_scratch_path(spark, "trips-by-month"),
        [PICKUP_MONTH_COL],
    )
    return short_trips_in_period(partitioned, start, end, below_miles)


def trip_format_conversion(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    text_codec: str = "gzip",
) -> DataFrame:
    """Write the trips as CSV, JSON Lines and Parquet, and compare the copies' sizes and totals.

    CSV and JSON are read back with schema inference, as a consumer without the schema would read
    them. They are compressed because plain text is many times larger than the source table; set
    ``text_codec`` to ``none`` to compare uncompressed sizes.
    """
    formats = [("csv", text_codec), ("json", text_codec), ("parquet", "snappy")]
    root = target or scratch.new_scratch_path(spark, "trip-formats")

    def summarize_copy(copy: StoredCopy) -> DataFrame:
        df = copy.read(spark)
        # Schema inference finds no columns in an empty copy.
        total = (F.col("total_amount") if df.columns else F.lit(None)).cast("double")
        return df.agg(
            F.lit(copy.file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            money_sum(total).alias("revenue"),
            F.count_if(total > 100).alias("over_100"),
            F.lit(stored_bytes(spark, copy.path)).cast("long").alias("size_bytes"),
        )

    copies = write_copies(read_trips(spark, data_dir), root, formats)
    return union_all(run_concurrently(spark, summarize_copy, copies))


def trip_write_modes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check how a storage location handles existing data under each write mode.

    Writes the oldest file and appends the rest, retries the oldest in ``ignore`` and ``error``
    modes, then overwrites the table with the rest. ``target`` must not already exist.
    """
    trips = read_trips(spark, data_dir)
    target = target or scratch.new_scratch_path(spark, "write-modes")
    is_oldest_month = F.col("file_month") == trips.agg(F.min("file_month")).first()[0]
    oldest_trips = trips.where(is_oldest_month)
    remaining_trips = trips.where(~is_oldest_month)
    writes = [
        ("error", oldest_trips),
        ("append", remaining_trips),
        ("ignore", oldest_trips),
        ("error", oldest_trips),
        ("overwrite", remaining_trips),
    ]
    results = []
    for step_no, (mode, df) in enumerate(writes, start=1):
        rejected = not try_write(df, target, mode)
        if rejected and step_no == 1:
            raise FileExistsError(
                f"{target} holds data that the last step would overwrite"
            )
        totals = totals_by(read_with_schema(spark, target, trips.schema)).first()
        results.append((step_no, mode, rejected, totals.trips, totals.revenue))
    schema = "step_no int, write_mode string, refused boolean, row_count bigint, revenue double"
    return from_values(spark, results, schema)


def trip_files_rebalance_compact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rebalanced_files: int = 8,
    compacted_files: int = 2,
    rebalanced_megabytes: float | None = None,
    compacted_megabytes: float | None = None,
) -> DataFrame:
    """Repartition the trips into evenly sized files, compact them, and summarize both layouts.

    Each file is written by a single task, so for large tables pass a target file size in megabytes,
    from which the file count is derived. Each compaction task reads an equal share of the
    rebalanced files, which are sorted by pickup time and Zstandard-compressed to keep them small.
    """

    def get_file_count(path: str, megabytes: float | None, default: int) -> int:
        return (
            math.ceil(stored_bytes(spark, path) / 1e6 / megabytes)
            if megabytes
            else default
        )

    root = target or scratch.new_scratch_path(spark, "trip-layouts")
    num_files = get_file_count(
        table_path(data_dir, "taxi_trips"), rebalanced_megabytes, rebalanced_files
    )
    repartitioned = (
        read_trips(spark, data_dir)
        .repartition(num_files)
        .sortWithinPartitions(PICKUP_TIME_COL)
    )
    rebalanced = overwrite(repartitioned, f"{root}/rebalanced", compression="zstd")
    num_files = get_file_count(
        f"{root}/rebalanced", compacted_megabytes, compacted_files
    )
    with unsplit_files(spark):
        compacted = overwrite(
            compact(rebalanced, num_files), f"{root}/compacted", compression="zstd"
        )

    def summarize_layout(layout: str, df: DataFrame) -> DataFrame:
        return totals_by(df, "_metadata.file_name").agg(
            F.lit(layout).alias("layout"),
            F.count("*").cast("int").alias("file_count"),
            F.zeroifnull(F.sum("trips")).alias("row_count"),
            money_sum("revenue").alias("revenue"),
            F.zeroifnull(F.max("trips")).alias("largest_file_rows"),
        )

    return summarize_layout("rebalanced", rebalanced).union(
        summarize_layout("compacted", compacted)
    )


def trips_sorted_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all trips with row numbers, globally sorted by total amount descending.

    Reading the output files in name order preserves the sort order.
    """
    trips = read_trips(spark, data_dir).select(
        "total_amount", PICKUP_TIME_COL, PICKUP_ZONE_COL
    )
    sort_keys = [
        F.desc_nulls_last("total_amount"),
        F.asc_nulls_last(PICKUP_TIME_COL),
        F.asc_nulls_last(PICKUP_ZONE_COL),
    ]
    with in_total_order(trips, sort_keys, "sort_position") as sorted_trips:
        return overwrite(
            sorted_trips, target or scratch.new_scratch_path(spark, "sorted-trips")
        )


def _prepare_for_load(trips: DataFrame) -> DataFrame:
    """Deduplicate a file's billed trips and cluster them by output partition in one shuffle."""
    num_partitions = get_shuffle_partitions(trips.sparkSession)
    in_file_month = F.col(PICKUP_MONTH_COL) == F.col("file_month")
    salt_buckets = F.when(in_file_month, num_partitions).otherwise(
        math.ceil(num_partitions * _OUT_OF_MONTH_FRACTION)
    )
    partition_id = (
        F.pmod(F.hash(PICKUP_MONTH_COL), F.lit(num_partitions))
        + F.pmod(F.hash(*trips.columns), salt_buckets)
    ) % num_partitions
    return (
        trips.where(billed() & F.col(PICKUP_TIME_COL).isNotNull())
        .withColumn(PICKUP_MONTH_COL, month_label(PICKUP_TIME_COL))
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .distinct()
        .drop("_task")
    )
