"""Predicates for building validation rules. Nulls follow SQL three-valued logic."""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName, as_column


def all_of(*conditions: Column) -> Column:
    """Return true if all conditions are true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(*conditions: Column) -> Column:
    """Return true if at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, i.e. for the rows a filter would drop."""
    return ~condition.eqNullSafe(True)


def all_positive(*values: ColumnOrName) -> Column:
    """Return true if all values are greater than zero."""
    return all_of(*(as_column(value) > 0 for value in values))


def in_range(
    value: ColumnOrName,
    lower: Column | float,
    upper: Column | float,
    closed: Literal["both", "left", "right", "neither"],
) -> Column:
    """Return true if ``value`` is within the bounds; ``closed`` sets which are inclusive."""
    lower_op, upper_op = {
        "both": (operator.ge, operator.le),
        "left": (operator.ge, operator.lt),
        "right": (operator.gt, operator.le),
        "neither": (operator.gt, operator.lt),
    }[closed]
    return lower_op(as_column(value), lower) & upper_op(as_column(value), upper)
