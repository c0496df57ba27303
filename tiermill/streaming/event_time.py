"""Tumbling windows over wall-clock event times, closed by a watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions.times import SECONDS_PER_DAY, epoch_to_utc_timestamp

# A new stream's watermark starts at the Unix epoch, which would drop older rows that are not late,
# such as those from a clock reset to 1969-12-31 19:00. Event times are therefore shifted forward
# 2,000 years inside the stream; progress reports show the watermark with the shifted year but the
# correct month, day and time.
_EVENT_TIME_OFFSET_SECONDS = 730_485 * SECONDS_PER_DAY


def windowed_totals(
    stream_df: DataFrame,
    time_col: str,
    window_size: str,
    delay: str,
    keys: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Aggregate by ``window_start`` and ``keys``, windowing on a timezone-naive timestamp column.

    ``window_size`` must divide a day evenly, such as ``1 hour``. A window closes once the maximum
    event time is ``delay`` past its end. Spark then emits it, evicts its state and drops any late
    rows for it, which keeps the state bounded. Filter out future-dated rows first: a single one
    would advance the watermark and close every earlier window.
    """
    event_time = F.timestamp_seconds(
        F.unix_timestamp(time_col) + _EVENT_TIME_OFFSET_SECONDS
    )
    windowed_df = (
        stream_df.withColumn("_event_time", event_time)
        .withWatermark("_event_time", delay)
        .groupBy(F.window("_event_time", window_size), *keys)
        .agg(*aggs)
    )
    window_start = epoch_to_utc_timestamp(
        F.unix_seconds("window.start") - _EVENT_TIME_OFFSET_SECONDS
    )
    return windowed_df.select(
        window_start.alias("window_start"), *windowed_df.columns[1:]
    )
