"""Tests for the cleaning, comparison, sampling, time series and layout operators."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, to_sorted_tuples
from tiermill.errors import DataCheckError
from tiermill.operators import series
from tiermill.operators.cleaning import (
    CleaningStep,
    deduplicate_by_key,
    cleaning_funnel,
    apply_cleaning_steps,
)
from tiermill.operators.comparison import multiset_diff, assert_same_rows
from tiermill.operators.layout import cached, compact, ensure_parallelism
from tiermill.operators.profiling import describe
from tiermill.operators.sampling import sample, split_label


@pytest.fixture
def numbers(spark):
    return spark.createDataFrame(
        [(n,) for n in (None, None, 1, 1, 1, 2, 50, 50)], "n int"
    )


@pytest.mark.parametrize(("below", "left"), [(10, [8, 6, 3, 2]), (0, [8, 6, 3, 0])])
def test_cleaning_step_counts_match_funnel(numbers, below, left):
    n = F.col("n")
    steps = [
        CleaningStep("present", n.isNotNull()),
        CleaningStep("distinct"),
        CleaningStep("small", n < below),
    ]
    cleaned_df, counts = apply_cleaning_steps(numbers, steps)
    assert len(cleaned_df.collect()) == left[-1]
    assert [step_count.rows for step_count in counts.values()] == left
    assert [row.rows_left for row in cleaning_funnel(numbers, steps).collect()] == left


def test_cleaning_funnel_without_deduplication_step(numbers):
    report_df = cleaning_funnel(numbers, [CleaningStep("small", F.col("n") < 10)])
    assert to_sorted_tuples(report_df) == [
        (1, "raw", 8, 0, 0.0),
        (2, "small", 4, 4, 50.0),
    ]


def test_deduplicate_by_key_preserves_values_of_selected_row(spark):
    rows = [("a", 1, "low"), ("a", 2, None), ("a", None, "none"), (None, None, "only")]
    df = spark.createDataFrame(rows, "key string, size int, note string")
    deduplicated_df = deduplicate_by_key(df, ["key"], ["size"], rows=F.count("*"))
    assert to_sorted_tuples(deduplicated_df) == [
        (None, 1, None, "only"),
        ("a", 3, 2, None),
    ]


def test_stddev_of_constant_column_is_exactly_zero(spark):
    constant_df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert describe(constant_df, ["x"]).first().stddev_value == 0.0
    assert describe(constant_df.limit(1), ["x"]).first().stddev_value is None


def test_multiset_diff_compares_duplicate_counts(numbers):
    diff_df = multiset_diff(numbers, numbers.distinct())
    assert to_sorted_tuples(diff_df) == [(None, 2, 1), (1, 3, 1), (50, 2, 1)]
    assert_same_rows(numbers, numbers.repartition(3), "shuffled")
    assert_same_rows(numbers.limit(0), numbers.limit(0), "empty")


@pytest.mark.parametrize("other", [[], [(None, 1)] * 2, [(1, None)], [(2, None)] * 2])
def test_assert_same_rows_raises_on_mismatch(spark, other):
    schema = "a int, b int"
    df = spark.createDataFrame([(1, None)] * 2, schema)
    with pytest.raises(DataCheckError, match="the answers differ"):
        assert_same_rows(df, spark.createDataFrame(other, schema), "the answers")


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_rows(num_partitions, seed):
        return to_sorted_tuples(
            sample(spark.range(10_000, numPartitions=num_partitions), 0.2, "id", seed)
        )

    assert sample_rows(1, seed=1) == sample_rows(7, seed=1) != sample_rows(7, seed=2)
    assert len(sample_rows(1, seed=1)) == pytest.approx(2000, abs=200)


def test_split_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(10_000)
        .groupBy(split_label({"a": 6, "b": 3, "c": 1, "d": 0}, "id"))
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {"a": 6000, "b": 3000, "c": 1000}, abs=200
    )


def test_rejects_invalid_sample_fraction_and_split_weights(spark):
    with pytest.raises(ValueError):
        sample(spark.range(1), 20, "id")
    with pytest.raises(ValueError):
        split_label({"train": 1.2, "test": -0.2}, "id")


def test_row_windows_span_date_gaps_but_day_windows_do_not(spark):
    rows = [
        (date(2024, 1, day), amount)
        for day, amount in ((1, 10.0), (2, 20.0), (10, 60.0))
    ]
    trend_df = spark.createDataFrame(rows, "day date, amount double").select(
        series.moving_average("amount", series.trailing_rows_window(7, "day")),
        series.moving_average("amount", series.trailing_days_window(7, "day")),
        series.previous_period_value("amount", "day"),
    )
    assert to_sorted_tuples(trend_df) == [(10, 10, None), (15, 15, 10), (30, 60, 20)]


def test_cached_unpersists_on_exception(spark):
    df = spark.range(10)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_ensure_parallelism_repartitions_only_when_too_few_partitions(spark):
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == 4
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(100, numPartitions=3))
    )


def test_compact_avoids_shuffle_when_reducing_partitions(spark):
    coalesced_df, repartitioned_df = (
        compact(spark.range(100, numPartitions=n), 2) for n in (8, 1)
    )
    assert (
        coalesced_df.rdd.getNumPartitions()
        == repartitioned_df.rdd.getNumPartitions()
        == 2
    )
    assert "Exchange" not in get_physical_plan(coalesced_df)
