"""Wrappers that apply Python functions to columns as UDFs.

UDFs are slow, so use them only for logic with no built-in Spark function. Prefer the pandas UDF:
it transfers whole Arrow batches and calls the function once per batch.
"""

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tiermill.functions import ColumnOrName


def apply_udf(
    value: ColumnOrName, func: Callable[[Any], Any], return_type: DataType | str
) -> Column:
    """Apply ``func`` as a scalar UDF. Null inputs return null without calling it."""

    def null_safe_func(item):
        return None if item is None else func(item)

    return F.udf(null_safe_func, return_type, useArrow=True)(value)


def apply_pandas_udf(
    value: ColumnOrName,
    func: Callable[[pd.Series], pd.Series],
    return_type: DataType | str,
) -> Column:
    """Apply ``func`` as a pandas UDF to each batch's non-null values. Null inputs return null."""

    def null_safe_func(series: pd.Series) -> pd.Series:
        not_null = series.notna()
        results = pd.Series(None, index=series.index, dtype=object)
        if not_null.any():
            results[not_null] = func(series[not_null]).to_numpy(dtype=object)
        return results

    return F.pandas_udf(null_safe_func, return_type)(value)


def assert_column_equals(actual: Column, expected: Column, label: str) -> Column:
    """Return ``actual``, failing the job on the first row where it differs from ``expected``."""
    error_message = F.format_string(
        "%s gave %s instead of %s", F.lit(label), actual, expected
    )
    return F.when(actual.eqNullSafe(expected), actual).otherwise(
        F.raise_error(error_message)
    )
