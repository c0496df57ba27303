"""Global and per-group top-N selection. Each task prunes its rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions import ColumnOrName
from tiermill.operators.layout import in_total_order
from tiermill.operators.ordered import row_number, scan_groups


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, numbered from 1 in a leading ``place`` column."""
    row_num = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_num.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``place`` column after the keys.

    Spark prunes before the shuffle only if ``n`` is within ``windowGroupLimitThreshold``. For
    larger ``n``, groups are numbered in slices so that no single task has to sort a skewed group.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn("place", F.row_number().over(window))
    else:
        with in_total_order(df, order, "_position") as sorted_df:
            materialized = scratch.materialize(sorted_df, "ordered")
        ranked = scan_groups(materialized, keys, ["_position"], place=row_number())
    non_key_cols = [name for name in df.columns if name not in keys]
    return ranked.where(F.col("place") <= n).select(
        *keys, F.col("place").cast("int"), *non_key_cols
    )


def rows_with_max(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct rows where ``column`` equals its global maximum."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar()).distinct()
