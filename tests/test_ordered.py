"""Compare the sliced window functions with native Spark windows and brute-force results."""

import math
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import (
    get_physical_plan,
    count_rows_per_partition,
    to_sorted_tuples,
)
from tiermill.operators import joins, ordered
from tiermill.operators.layout import in_total_order
from tiermill.operators.ranking import top_n_per_group


@pytest.fixture(scope="module")
def events(spark):
    """Return events with a hot key, a null key, small groups, many ties and null values."""
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 15 + list("abcdefgh")
    rows = [
        (
            event_id,
            rng.choice(keys),
            rng.randint(-40, 40) * 1.25,
            rng.choice([None, -3, 1, 7]),
        )
        for event_id in range(300)
    ]
    return spark.createDataFrame(rows, "id int, key string, score double, value int")


@pytest.fixture(scope="module")
def mostly_copies(spark):
    """Return a skewed DataFrame in which half of the rows are identical."""
    score = F.when(F.col("id") % 2 == 0, 5.0).otherwise(F.col("id") / 100)
    return (
        spark.range(400_000, numPartitions=16)
        .select(F.lit(1), score)
        .toDF("key", "score")
    )


@pytest.mark.parametrize("keys", [["key"], [], ["key", "value"]])
def test_scan_groups_matches_native_windows(events, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        F.sum(F.zeroifnull("value")).over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lead("value").over(window),
        F.lead("key", 3).over(window),
    )
    actual_df = ordered.scan_groups(
        events,
        keys,
        [ordered.descending("score"), "id"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        whole=ordered.group_sum("value"),
        following=ordered.lead_value("value"),
        third=ordered.lead_value("key", 3),
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_scan_groups_orders_ties_consistently(events):
    scans = {"no": ordered.row_number(), "following": ordered.lead_value("id")}
    actual_df = ordered.scan_groups(
        events, [], ["value"], **scans, so_far=ordered.running_sum("id")
    )
    rows = sorted(actual_df.collect(), key=lambda row: row.no)
    ids = [row.id for row in rows]
    assert [row.no for row in rows] == list(range(1, 301))
    assert [row.following for row in rows] == [*ids[1:], None]
    assert [row.so_far for row in rows] == list(accumulate(ids))


def test_lead_offset_spans_multiple_small_slices(spark):
    actual_df = ordered.scan_groups(
        spark.range(8), [], ["id"], ahead=ordered.lead_value("id", 5)
    )
    assert to_sorted_tuples(actual_df) == [
        (n, n + 5 if n < 3 else None) for n in range(8)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_explode_ranks_matches_native_windows(events, descending, monkeypatch):
    monkeypatch.setattr(ordered, "_PIECE_ROWS", 2)
    window = Window.partitionBy("key").orderBy(
        F.desc("score") if descending else "score"
    )
    rank_cols = [
        rank_fn().over(window) for rank_fn in (F.rank, F.dense_rank, F.row_number)
    ]
    actual_df = ordered.explode_ranks(
        ordered.rank_distinct_values(events, ["key"], "score", descending)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        events.select("key", "score", *rank_cols)
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 1])
def test_with_ranks_matches_native_windows(events, broadcast_rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    window = Window.partitionBy("key").orderBy(F.desc("value"))
    has_value = F.isnotnull("value")
    rank_cols = [
        F.when(has_value, rank_fn().over(window)) for rank_fn in (F.rank, F.dense_rank)
    ]
    actual_df = ordered.with_ranks(events, ["key"], "value", greatest_first=True)
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        events.select("*", *rank_cols)
    )


@pytest.mark.parametrize("slice_width", [None, 0.5, 10.0])
def test_exact_quantiles_match_nearest_rank_method(events, slice_width):
    probabilities = {"lowest": 0, "quarter": 0.25, "half": 0.5, "highest": 1}
    scores_by_key = {}
    for row in events.collect():
        scores_by_key.setdefault(row.key, []).append(row.score)
    actual_df = ordered.exact_quantiles(
        events, ["key"], "score", slice_width, **probabilities
    )
    assert {key: stats for key, *stats in actual_df.collect()} == {
        key: [
            len(v),
            *(
                sorted(v)[max(math.ceil(p * len(v)), 1) - 1]
                for p in probabilities.values()
            ),
        ]
        for key, v in scores_by_key.items()
    }


@pytest.mark.parametrize("n", [2, 5000])
def test_top_n_per_group_for_small_and_large_n(events, n):
    order_by = [F.desc("score"), "id"]
    rank_col = (
        F.row_number().over(Window.partitionBy("key").orderBy(*order_by)).alias("place")
    )
    expected_df = events.select("key", rank_col, "id", "score", "value").where(
        F.col("place") <= n
    )
    assert to_sorted_tuples(
        top_n_per_group(events, ["key"], order_by, n)
    ) == to_sorted_tuples(expected_df)


def test_row_number_distributes_duplicates_across_partitions(mostly_copies):
    numbered_df = ordered.scan_groups(
        mostly_copies, ["key"], ["score"], no=ordered.row_number()
    )
    assert max(count_rows_per_partition(numbered_df)) < 160_000
    assert numbered_df.agg(F.count_distinct("no"), F.max("no")).first() == (
        400_000,
        400_000,
    )


def test_explode_ranks_distributes_duplicates_across_partitions(mostly_copies):
    ranked_df = ordered.explode_ranks(
        ordered.rank_distinct_values(mostly_copies, ["key"], "score")
    )
    assert max(count_rows_per_partition(ranked_df)) < 160_000
    assert ranked_df.agg(F.count_distinct("row_no"), F.max("row_no")).first() == (
        400_000,
        400_000,
    )


def test_total_order_holds_across_partitions(events):
    with in_total_order(
        events, [F.desc_nulls_last("value"), "id"], "position"
    ) as sorted_df:
        actual = sorted_df.collect()
    expected = sorted(
        events.collect(), key=lambda r: (r.value is None, -(r.value or 0), r.id)
    )
    assert [(row.position, row.id) for row in actual] == list(
        enumerate((r.id for r in expected), 1)
    )


def test_plan_contains_each_slice_search_step_once_per_pass(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    actual_df = ordered.scan_groups(
        session.range(100), [], ["id"], so_far=ordered.running_sum("id")
    )
    assert get_physical_plan(actual_df).count("] <= _place") == 2 * 4
    assert to_sorted_tuples(actual_df) == list(enumerate(accumulate(range(100))))


def test_lead_value_across_hundreds_of_slices(wide_spark):
    df = wide_spark.range(1000).withColumn("key", F.col("id") % 3)
    actual_df = ordered.scan_groups(df, ["key"], ["id"], ahead=ordered.lead_value("id"))
    assert to_sorted_tuples(actual_df) == [
        (n, n % 3, n + 3 if n < 997 else None) for n in range(1000)
    ]


@pytest.mark.parametrize("task_rows, tasks", [(None, 4), (100, 10), (1, 200)])
def test_scan_groups_partition_count_scales_with_row_count(
    wide_spark, monkeypatch, task_rows, tasks
):
    if task_rows:
        monkeypatch.setattr(ordered, "_ROWS_PER_TASK", task_rows)
    actual_df = ordered.scan_groups(
        wide_spark.range(1000), [], ["id"], no=ordered.row_number()
    )
    assert actual_df.rdd.getNumPartitions() == tasks
    assert to_sorted_tuples(actual_df) == [(n, n + 1) for n in range(1000)]


def test_summary_pass_searches_only_groups_on_slice_boundaries(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 100)
    actual_df = ordered.scan_groups(
        df, ["key"], ["id"], size=ordered.group_sum(F.lit(1))
    )
    plan_below_last_search = get_physical_plan(actual_df).rpartition("] <= _place")[2]
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan_below_last_search)
    assert to_sorted_tuples(actual_df) == [(n, n % 100, 10) for n in range(1000)]


def test_null_nan_and_signed_zero_keys_group_like_native_windows(wide_spark):
    keys = F.array(*map(F.lit, [None, math.nan, 0.0, -0.0, 1.5]))
    df = wide_spark.range(500).withColumn("key", keys[F.col("id") % 5])
    actual_df = ordered.scan_groups(df, ["key"], ["id"], no=ordered.row_number())
    expected_df = df.select(
        "id", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_sorted_tuples(actual_df.select("id", "no")) == to_sorted_tuples(
        expected_df
    )
