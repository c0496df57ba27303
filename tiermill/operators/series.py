"""Window functions for trends and shares over pre-aggregated tables.

These windows process each group in a single task. That suits tables with one row per day, month or
category, where cardinality is bounded. For raw rows, see ``ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.functions.numbers import percent, round_half_up, to_minor_units


def previous_period_value(
    value: ColumnOrName, period_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the value from the previous available period, skipping missing periods."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(period_col))


def prior_year_value(
    value: ColumnOrName, month_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the value for the same month of the prior year, or null if that month is missing."""
    window = Window.partitionBy(*keys).orderBy(
        F.year(month_col) * 12 + F.month(month_col)
    )
    return F.first(value).over(window.rangeBetween(-12, -12))


def trailing_rows_window(
    num_rows: int, period_col: str, keys: Sequence[str] = ()
) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row, ignoring period gaps."""
    return Window.partitionBy(*keys).orderBy(period_col).rowsBetween(1 - num_rows, 0)


def trailing_days_window(
    num_days: int, date_col: str, keys: Sequence[str] = ()
) -> WindowSpec:
    """Return a window of ``num_days`` calendar days ending on the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - num_days, 0)
    )


def moving_average(amount: ColumnOrName, window: WindowSpec) -> Column:
    """Return the average of a monetary amount over ``window``, rounded to the cent."""
    return round_half_up(F.avg(to_minor_units(amount)).over(window)) / 100


def percent_of_group(value: ColumnOrName, keys: Sequence[str] = ()) -> Column:
    """Return the row's value as a percentage of its group's total."""
    return percent(value, F.sum(value).over(Window.partitionBy(*keys)))


def rank_by(value_col: str, keys: Sequence[str] = ()) -> Column:
    """Rank rows per group by ``value_col`` descending; ties share a rank and leave gaps."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value_col)))
