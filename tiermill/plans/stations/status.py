"""Batch and streaming jobs for bike and dock availability per station."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.documents import get_json_value_by_key
from tiermill.functions.times import SECONDS_PER_DAY
from tiermill.operators.counting import RowCounter
from tiermill.plans.stations.feeds import (
    POLL_SCHEMA,
    STATION_ID_COL,
    STATUS_FIELDS,
    documents,
    explode_entries,
    get_latest_reports,
    read_station_list,
    read_status_polls,
    parse_status_reports,
)
from tiermill.sources.tables import overwrite
from tiermill.streaming.runner import read_file_stream
from tiermill.streaming.sinks import append_deduplicated_rows, publish_snapshot

log = logging.getLogger(__name__)

# The history is partitioned into 30-day periods. Period numbers wrap around, which caps the
# number of partitions that bad timestamps can create.
_PERIOD_SECONDS = 30 * SECONDS_PER_DAY
_PERIODS = 1000


def station_status_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten status documents into a Parquet table of entries and log how many were malformed."""
    parsed = documents(read_status_polls(spark, data_dir), STATUS_FIELDS)
    malformed_counter = RowCounter(parsed, where=F.col("stations").isNull())
    table = overwrite(
        explode_entries(malformed_counter.table),
        target or scratch.new_scratch_path(spark, "station-status"),
    )
    log.info("%d documents were unreadable", malformed_counter.rows)
    return table


def station_bike_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mechanical and e-bike counts and notices from status entries with varying schemas."""
    types_col = "num_bikes_available_types"
    fields = f"{STATION_ID_COL} string, {types_col} string, notice struct<text string>"
    return explode_entries(
        documents(read_status_polls(spark, data_dir), fields)
    ).select(
        "poll_id",
        "entry_no",
        STATION_ID_COL,
        get_json_value_by_key(types_col, "mechanical", "int").alias("mechanical"),
        get_json_value_by_key(types_col, "ebike", "int").alias("ebike"),
        F.col("notice.text").alias("notice_text"),
    )


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's name, location, capacity and latest bike and dock counts."""
    latest = get_latest_reports(read_status_polls(spark, data_dir)).drop("entries_seen")
    return read_station_list(spark, data_dir).join(latest, STATION_ID_COL, "left")


def stream_station_status(
    spark: SparkSession,
    watched: str,
    data_dir: str,
    target: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Maintain a snapshot of each reporting station's latest state from a stream of poll files.

    Each call resumes from the checkpoint under ``target``. Names are joined from the station list
    in ``data_dir`` at publish time, so renaming a station does not require a new checkpoint.
    """

    def add_station_names(state: DataFrame) -> DataFrame:
        joined = state.join(
            read_station_list(state.sparkSession, data_dir), STATION_ID_COL, "left"
        )
        return joined.select(STATION_ID_COL, "station_name", *state.columns[1:])

    polls = read_file_stream(spark, watched, POLL_SCHEMA, files_per_batch, file_format)
    return publish_snapshot(
        get_latest_reports(polls), target, follow_seconds, present=add_station_names
    )


def stream_station_history(
    spark: SparkSession,
    watched: str,
    target: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Append station reports to a deduplicated history, no matter how late they arrive.

    Each call resumes from the checkpoint under ``target``.
    """
    polls = read_file_stream(spark, watched, POLL_SCHEMA, files_per_batch, file_format)
    state_cols = (
        "num_bikes_available",
        "num_docks_available",
        "is_installed",
        "is_renting",
    )
    reports = parse_status_reports(polls).select(
        STATION_ID_COL, "last_reported", *state_cols
    )
    period = F.pmod(F.floor(F.col("last_reported") / _PERIOD_SECONDS), F.lit(_PERIODS))
    return append_deduplicated_rows(reports, period, target, follow_seconds)
