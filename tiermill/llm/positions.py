"""Column expressions for position arrays. Positions are 0-based and span ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate it for every array element that ``body`` iterates over.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions_below(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, empty if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by the spans."""
    span_positions = F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.sort_array(F.array_distinct(F.flatten(span_positions)))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def to_spans(covered: Column) -> Column:
        def is_boundary(step: int) -> Callable[[Column, Column], Column]:
            return lambda position, index: ~F.get(covered, index + step).eqNullSafe(
                position + step
            )

        firsts, lasts = (F.filter(covered, is_boundary(step)) for step in (-1, 1))
        return F.zip_with(firsts, lasts, lambda first, last: span(first, last + 1))

    return let(covered_positions(spans), to_spans)


def total_length(spans: Column) -> Column:
    """Sum the span lengths, assuming the spans do not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])


def filter_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array elements whose positions are not covered by any span."""

    def select_uncovered(array: Column) -> Column:
        positions = F.array_except(
            positions_below(F.size(array)), covered_positions(spans)
        )
        return F.transform(positions, lambda position: array[position])

    return let(items, select_uncovered)
