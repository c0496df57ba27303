"""Decimal-exact rounding and sums on double columns, plus safe division.

Monetary amounts arrive as doubles representing low-precision decimals. Summing them as doubles
makes the last cent depend on row order, and casting every row to DECIMAL is several times slower
than the scan. Sums therefore use cents as 64-bit integers, and rounding uses double arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName, as_column

# A product or quotient of low-precision decimals can fall a few ULPs below an exact rounding tie
# (1.005 * 100 is 100.49999999999999). Adding this relative epsilon moves every such tie past the
# midpoint without changing how any other value of up to 14 digits rounds.
_RELATIVE_EPSILON = 2.0**-49
# Cap the epsilon so it does not alter very large values that need no rounding.
_MAX_EPSILON = 0.125
_OUTLIER_THRESHOLD_CENTS = 1e11


def round_half_up(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round a double as the decimal it represents, with ties away from zero. Never returns -0.0."""
    scaled = as_column(value) * 10.0**decimals
    eps = F.least(
        F.greatest(scaled * _RELATIVE_EPSILON, F.lit(-_MAX_EPSILON)),
        F.lit(_MAX_EPSILON),
    )
    return F.rint(scaled + eps) / 10**decimals + 0.0


def to_minor_units(value: ColumnOrName, decimals: int = 2) -> Column:
    """Convert a value with up to ``decimals`` decimal places to minor units, e.g. dollars to cents.

    The result remains a double, which avoids overflow and sums exactly up to 9e15 units.
    """
    return F.rint(as_column(value) * 10**decimals) + 0.0


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts to the cent, regardless of row order; null if there are no values.

    Outliers that would overflow an integer sum are summed separately as doubles and then added.
    """
    cents = to_minor_units(amount)
    is_outlier = F.abs(cents) >= _OUTLIER_THRESHOLD_CENTS
    integer_sum = F.sum(F.when(is_outlier, 0).otherwise(cents.cast("long")))
    return (integer_sum + F.sum(F.when(is_outlier, cents).otherwise(0.0))) / 100


def rounded_mean(value: ColumnOrName, decimals: int = 2) -> Column:
    """Average values with up to ``decimals`` decimal places and round to the same scale."""
    return round_half_up(F.avg(to_minor_units(value, decimals))) / 10**decimals


def unit_price(
    amount: ColumnOrName, quantity: ColumnOrName, decimals: int | None = None
) -> Column:
    """Divide an amount by a quantity, optionally rounded; null unless the quantity is positive."""
    price = F.try_divide(amount, F.greatest(quantity, F.lit(0)))
    return price if decimals is None else round_half_up(price, decimals)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the label of the first bound above ``value``; ``otherwise`` for null or no match."""
    labels = [
        F.when(as_column(value) < bound, label) for label, bound in upper_bounds.items()
    ]
    return F.coalesce(*labels, F.lit(otherwise))
