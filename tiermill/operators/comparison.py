"""Compare two tables as multisets: row order is ignored, duplicates count and nulls are equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermill.errors import DataCheckError


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``old_copies`` and ``new_copies`` differ, in one shuffle."""
    is_old = F.col("_is_old")
    return (
        _union_with_source_flag(old, new)
        .groupBy(*old.columns)
        .agg(
            F.count_if(is_old).alias("old_copies"),
            F.count_if(~is_old).alias("new_copies"),
        )
        .where(F.col("old_copies") != F.col("new_copies"))
    )


def assert_same_rows(old: DataFrame, new: DataFrame, label: str) -> None:
    """Raise ``DataCheckError`` with example mismatches unless both tables have the same rows.

    Tables with the same row count and checksum (the sum of their 64-bit row hashes) pass without
    shuffling their rows. Otherwise they are compared row by row.
    """
    row_hash = F.xxhash64(*old.columns, *(F.isnull(name) for name in old.columns))
    sign = F.when(F.col("_is_old"), 1).otherwise(-1)
    # Sum the hash in 16-bit chunks to avoid overflow.
    hash_chunks = [
        F.shiftright(row_hash, bits).bitwiseAND(0xFFFF) for bits in range(0, 64, 16)
    ]
    deltas = [F.sum(sign * term) for term in (F.lit(1), *hash_chunks)]
    if not any(_union_with_source_flag(old, new).agg(*deltas).first()):
        return
    examples = multiset_diff(old, new).take(5)
    if examples:
        raise DataCheckError(f"{label} differ, for example in {examples}")


def _union_with_source_flag(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("_is_old", F.lit(True)).unionByName(
        new.withColumn("_is_old", F.lit(False))
    )
