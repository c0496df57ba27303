"""Partitioning, file layout and caching utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.operators.ordered import OFFSET_COL, SLICE_COL, sort_into_slices

_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and unpersist it on exit, even on error."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if at least half of them would otherwise be idle.

    Use before expensive per-row work. Streams and tables with enough splits, which includes any
    large table, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = not df.isStreaming and df.rdd.getNumPartitions() * 2 <= cores
    return df.repartition(cores) if needs_repartition else df


@contextmanager
def unsplit_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to scan each file as one partition.

    By default Spark splits files by byte range but assigns rows by whole row group. That leaves
    some partitions empty even for evenly sized files, so coalescing them gives skewed output.
    """
    original_conf = {name: spark.conf.get(name) for name in _SPLIT_SETTINGS}
    for name in original_conf:
        spark.conf.set(name, "1t")
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def compact(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce to exactly ``num_partitions``, shuffling only if ``df`` has fewer partitions.

    To compact existing files evenly, call this and write the result inside :func:`unsplit_files`.
    """
    can_coalesce = df.rdd.getNumPartitions() >= num_partitions
    return (
        df.coalesce(num_partitions) if can_coalesce else df.repartition(num_partitions)
    )


@contextmanager
def in_total_order(
    df: DataFrame, order: Sequence[ColumnOrName], position: str
) -> Iterator[DataFrame]:
    """Yield ``df`` globally sorted, with a 1-based row number in the ``position`` column.

    Files written inside the block preserve that order when read in filename order. Rows are
    shuffled once: each row number is the offset within its partition plus the row count of all
    preceding partitions.
    """
    with cached(sort_into_slices(df, order), StorageLevel.DISK_ONLY) as sorted_df:
        preceding_count = F.sum("count").over(Window.orderBy(SLICE_COL)) - F.col(
            "count"
        )
        start_offsets = (
            sorted_df.groupBy(SLICE_COL)
            .count()
            .select(SLICE_COL, preceding_count.alias("_start"))
        )
        # Safe to broadcast: ``start_offsets`` has one row per partition.
        yield sorted_df.join(F.broadcast(start_offsets), SLICE_COL, "left").select(
            (F.col("_start") + F.col(OFFSET_COL) + 1).alias(position), *df.columns
        )
