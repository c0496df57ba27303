"""Date and timestamp functions that are independent of the session time zone.

Spark's ``timestampdiff`` and ``date_format`` first convert TIMESTAMP_NTZ values to the session time
zone, which shifts them around daylight saving transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName, as_column
from tiermill.functions.predicates import in_range

SECONDS_PER_DAY = 86_400


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds between two TIMESTAMP_NTZ values; may be negative."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def in_period(timestamp: ColumnOrName, start: str, end: str) -> Column:
    """Return true within ``[start, end)``. Bounds are ISO dates or timestamps with no time zone."""
    start_ts, end_ts = (F.lit(bound).cast("timestamp_ntz") for bound in (start, end))
    return in_range(timestamp, start_ts, end_ts, closed="left")


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date, TIMESTAMP_NTZ or ``yyyy-MM`` string to the first day of the month."""
    return F.trunc(as_column(value).try_cast("date"), "month")


def month_label(value: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ as ``yyyy-MM``."""
    return F.substring_index(as_column(value).cast("date").cast("string"), "-", 2)


def try_make_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from year, month and day; null if invalid or outside the years 1 to 9999."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(start))), F.date_add(start, day - 1)
    )


def epoch_to_utc_timestamp(epoch_seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a TIMESTAMP_NTZ in UTC."""
    since_epoch = F.make_dt_interval(secs=as_column(epoch_seconds))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def epoch_to_utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    days = F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def epoch_to_utc_hour(epoch_seconds: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from Unix epoch seconds."""
    return (F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
