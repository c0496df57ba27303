"""Collect row counts as observed metrics, avoiding a second pass over the data."""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count all rows, or those matching ``where``, during the first action on ``table``.

    The count is exact when observed directly before a write. Before a shuffle, use it only for
    progress reporting, because rows recomputed after an executor loss are counted again.
    """

    def __init__(self, df: DataFrame, where: Column | None = None) -> None:
        condition = F.lit(True) if where is None else where
        self._plain = df.where(condition)
        self._observation = Observation()
        self.table = df.observe(self._observation, F.count_if(condition).alias("rows"))

    def count(self) -> int:
        """Return the row count. Mirrors ``DataFrame.count`` so callers can accept either type."""
        return self.rows

    @cached_property
    def rows(self) -> int:
        """The row count. Blocks until an action on ``table`` has finished."""
        try:
            return self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # AQE prunes subplans that turn out to be empty, along with their observed metrics.
            return self._plain.count()
