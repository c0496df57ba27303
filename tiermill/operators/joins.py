"""Skew-resistant joins between fact tables and lookup tables.

If the facts can be pre-aggregated by the join key, do that and use a plain ``join``, since the
aggregation removes the skew. These operators are for joins that must preserve individual fact rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermill.session import get_shuffle_partitions

log = logging.getLogger(__name__)

JoinType = Literal["inner", "left", "right", "full", "left_semi", "left_anti"]
LookupSize = Literal["small", "large"]

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Salt buckets for hot keys are sized so that about this many fill an average task.
_SALT_BUCKETS_PER_TASK = 8
# Count keys in this many hash cells per salt bucket, so few cold keys collide with a hot key.
_CELLS_PER_SALT_BUCKET = 8
# A stream's key frequencies are not known in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast limits, without fully scanning a large table."""
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*")))).take(
        MAX_BROADCAST_ROWS + 1
    )
    return (
        len(row_sizes) <= MAX_BROADCAST_ROWS
        and sum(row[0] for row in row_sizes) <= MAX_BROADCAST_BYTES
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    size: LookupSize = "small",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on shared column names; ``size`` only affects the join strategy.

    A ``small`` lookup is broadcast if it fits the limits, which avoids shuffling the facts.
    Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
    Detecting hot keys takes an extra pass over the fact keys. If ``facts`` is expensive to compute,
    pass a materialized table with a similar key distribution as ``key_source``.
    """
    if size not in ("small", "large"):
        raise ValueError(f"size must be 'small' or 'large', not {size!r}")
    on = list(on)
    if how in ("right", "full"):
        joined = join_lookup(
            facts, lookup, on, "inner" if how == "right" else "left", size, key_source
        )
        unmatched_lookup = lookup.join(facts.select(*on).distinct(), on, "left_anti")
        return joined.unionByName(unmatched_lookup, allowMissingColumns=True)
    if size == "small":
        if fits_broadcast(lookup):
            return facts.join(F.broadcast(lookup), on, how)
        log.info("the lookup on %s is too large to broadcast and will be shuffled", on)
    return _salted_join(
        facts, lookup, on, how, facts if key_source is None else key_source
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group aggregates onto ``rows``, using null-safe equality on ``keys``."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(aggregates.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, key_source: DataFrame
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt bucket."""
    # The salt depends on a row's values and partition ID, never on row order, so it is stable
    # across task retries. Including the partition ID spreads duplicate rows across buckets.
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), "_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted = (
        _with_salt_bucket_count(facts, on, key_source)
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    replicated = (
        _with_salt_bucket_count(lookup, on, key_source)
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _with_salt_bucket_count(
    df: DataFrame, on: list[str], key_source: DataFrame
) -> DataFrame:
    """Add the salt bucket count ``_pieces``: 1 for cold keys, scaled by frequency for hot keys."""
    if key_source.isStreaming:
        return df.withColumn("_pieces", F.lit(_STREAM_SALT_BUCKETS))
    total_buckets = get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_TASK
    typed_keys = [F.col(name).try_cast(key_source.schema[name].dataType) for name in on]
    cell = F.pmod(
        F.xxhash64(*typed_keys), F.lit(total_buckets * _CELLS_PER_SALT_BUCKET)
    )
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    # The fractions sum to 1, so fewer than ``total_buckets`` cells are hot at any table size.
    hot_cells = (
        key_source.groupBy(cell.alias("_cell"))
        .count()
        .select(
            "_cell", F.ceil(row_fraction * total_buckets).cast("int").alias("_pieces")
        )
        .where(F.col("_pieces") > 1)
    )
    with_cells = df.withColumn("_cell", cell).join(
        F.broadcast(hot_cells), "_cell", "left"
    )
    return with_cells.fillna(1, ["_pieces"]).drop("_cell")
