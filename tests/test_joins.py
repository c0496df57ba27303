"""Tests that lookup joins return the same rows as a plain join under every join strategy."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    get_physical_plan,
    count_rows_per_partition,
    to_sorted_tuples,
)
from tiermill.operators import joins


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: half of the rows are identical and 10% have a null join key."""
    number = F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(0)
    key = F.when(number % 10 != 3, number % 50)
    return spark.range(20_000, numPartitions=32).select(
        key.alias("key"), number.alias("number")
    )


@pytest.fixture(scope="module")
def names(spark):
    """Return a lookup with duplicate, unmatched and null keys of a narrower type than in ``facts``."""
    rows = [(0, "hot"), (1, "one"), (1, "uno"), (77, "unused"), (None, "nobody")]
    return spark.createDataFrame(rows, "key int, name string")


@pytest.mark.parametrize("size", ["small", "large"])
@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_lookup_matches_plain_join(facts, names, how, size):
    actual_df = joins.join_lookup(facts, names, ["key"], how, size)
    expected_df = facts.join(names, "key", how)
    assert actual_df.columns == expected_df.columns
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_large_lookup_reduces_partition_skew(facts, names):
    assert (
        max(count_rows_per_partition(facts.join(names.hint("merge"), "key", "left")))
        >= 10_000
    )
    assert (
        max(
            count_rows_per_partition(
                joins.join_lookup(facts, names, ["key"], size="large")
            )
        )
        < 9_000
    )


def test_unrepresentative_key_source_does_not_change_result(spark, facts, names):
    other_keys = spark.range(100).select(F.lit(1).cast("long").alias("key"))
    actual_df = joins.join_lookup(
        facts, names, ["key"], size="large", key_source=other_keys
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        facts.join(names, "key", "left")
    )


def test_large_lookup_supports_unhashable_fact_columns(facts, names):
    facts_with_map = facts.withColumn("tags", F.create_map(F.lit("number"), "number"))
    assert (
        joins.join_lookup(facts_with_map, names, ["key"], "left_semi", "large").count()
        == 10_400
    )


def test_small_lookup_is_broadcast_without_shuffle(facts, names):
    plan = get_physical_plan(joins.join_lookup(facts, names, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_over_broadcast_limit_falls_back_to_sort_merge(
    facts, names, limit, monkeypatch
):
    monkeypatch.setattr(joins, limit, 4)
    assert "SortMergeJoin" in get_physical_plan(
        joins.join_lookup(facts, names, ["key"], size="small")
    )


def test_unknown_size_raises_value_error(facts, names):
    with pytest.raises(ValueError, match="medium"):
        joins.join_lookup(facts, names, ["key"], size="medium")
