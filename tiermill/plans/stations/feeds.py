"""Readers and parsers for two polled bike-share feeds: station status and station information.

Each poll is a row of ``poll_id``, ``fetched_at`` and the raw ``payload``. A payload must be fully
valid JSON with an array at ``data.stations``. Error pages and truncated responses yield no entries,
even if some of their entries are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.documents import parse_json_object
from tiermill.functions.times import epoch_to_utc_timestamp
from tiermill.operators.cleaning import deduplicate_by_key
from tiermill.operators.joins import join_lookup
from tiermill.operators.layout import ensure_parallelism
from tiermill.operators.ordered import row_number, scan_groups
from tiermill.sources.lines import read_whole_files
from tiermill.sources.tables import read_table

STATION_ID_COL = "station_id"

POLL_SCHEMA = "poll_id bigint, fetched_at timestamp_ntz, payload string"

# Schema of a station entry in each feed. Timestamps are Unix epoch seconds.
STATUS_FIELDS = """
    station_id string, num_bikes_available int, num_docks_available int, is_installed int,
    is_renting int, last_reported bigint
"""
INFO_FIELDS = "station_id string, name string, lat double, lon double, capacity int"


def read_status_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status polls, ensuring parallelism because the files are highly compressed."""
    return ensure_parallelism(read_table(spark, data_dir, "station_status_feed"))


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one poll per response file, assigning poll IDs in order of modification time.

    IDs are derived from file paths and timestamps only, which avoids sorting the payloads. This
    metadata is materialized first, because every listing or scan of the directory holds an entry
    for each file in driver memory.
    """
    responses = read_whole_files(spark, path)
    files = responses.select(
        "file_path", F.col("file_modification_time").alias("saved")
    )
    files = scratch.materialize(
        files.coalesce(spark.sparkContext.defaultParallelism), "poll-files"
    )
    poll_ids = scan_groups(files, [], ["saved", "file_path"], poll_id=row_number())
    poll_ids = scratch.materialize(poll_ids, "poll-numbers")
    return join_lookup(responses, poll_ids, ["file_path"], key_source=files).select(
        "poll_id",
        epoch_to_utc_timestamp(F.unix_seconds("saved")).alias("fetched_at"),
        F.col("text").alias("payload"),
    )


def read_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid station list, keeping the last entry for each station."""
    snapshots = documents(read_table(spark, data_dir, "station_info_feed"), INFO_FIELDS)
    is_malformed = F.col("stations").isNull()
    latest = snapshots.orderBy(
        is_malformed, F.desc("fetched_at"), F.desc("poll_id")
    ).limit(1)
    stations = explode_entries(latest).where(F.col(STATION_ID_COL).isNotNull())
    return deduplicate_by_key(stations, [STATION_ID_COL], ["entry_no"]).select(
        STATION_ID_COL, F.col("name").alias("station_name"), "lat", "lon", "capacity"
    )


def documents(polls: DataFrame, entry_fields: str) -> DataFrame:
    """Parse each payload into ``last_updated`` and ``stations`` (null if malformed)."""
    schema = f"struct<last_updated bigint, data struct<stations array<struct<{entry_fields}>>>>"
    parsed = polls.withColumn("document", parse_json_object("payload", schema))
    return parsed.select(
        "poll_id", "fetched_at", "document.last_updated", "document.data.stations"
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode ``stations`` to one row per entry, with its zero-based index as ``entry_no``."""
    # A non-outer explode would get a size filter pushed below it, parsing every payload twice.
    exploded = F.posexplode_outer("stations").alias("entry_no", "entry")
    return (
        parsed.select("poll_id", "last_updated", exploded)
        .where(F.col("entry_no").isNotNull())
        .select("poll_id", "entry_no", "last_updated", "entry.*")
    )


def parse_status_reports(polls: DataFrame) -> DataFrame:
    """Parse status entries, dropping those without a station ID or report time."""
    return explode_entries(documents(polls, STATUS_FIELDS)).dropna(
        subset=[STATION_ID_COL, "last_reported"]
    )


def get_latest_reports(polls: DataFrame) -> DataFrame:
    """Return the latest report and ``entries_seen`` per station, from batch or streaming polls.

    Reports are ordered by event time (``last_reported``), so a stale response to a later poll does
    not replace a newer report.
    """
    state_cols = ["last_reported", "num_bikes_available", "num_docks_available"]
    reports = parse_status_reports(polls).select(
        STATION_ID_COL, "poll_id", "entry_no", *state_cols
    )
    latest = deduplicate_by_key(
        reports,
        [STATION_ID_COL],
        ["last_reported", "poll_id", "entry_no"],
        entries_seen=F.count("*"),
    )
    return latest.select(STATION_ID_COL, "entries_seen", *state_cols)
