"""Skew-resistant row numbers, running sums, lead values, ranks and quantiles.

A native Spark window sorts each group in one task, which stalls when one key holds a third of the
table. These operators range-partition each group into slices. The window runs within each slice,
and a one-row summary per slice carries counts, sums and values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions import ColumnOrName, as_column
from tiermill.operators.joins import join_group_aggregates, join_lookup
from tiermill.session import get_shuffle_partitions

SLICE_COL = "_slice"
OFFSET_COL = "_offset"

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_OFFSET_BITS = 33
# Runs of tied rows are exploded in chunks of at most this many rows.
_PIECE_ROWS = 10_000
_SAMPLED_ROWS_PER_SLICE = 100
# Target row count when packing slices into tasks, provided no core is left idle.
_ROWS_PER_TASK = 250_000
_SORT_KEY_COL = "_place"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated over slices in three phases.

    ``summary`` aggregates a group's rows in one slice. ``carry`` combines those summaries over a
    window of the group's slices. ``finish`` computes each row's result from its slice's carry value
    (null for a single-slice group) and a window over the rows in that slice. The summary may use
    ``OFFSET_COL`` for the first ``leading_rows`` rows of the slice.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]
    leading_rows: int = 0


def descending(number: ColumnOrName) -> Column:
    """Return a descending, nulls-last numeric sort key for :func:`scan_groups`."""
    return F.struct(
        F.isnull(number).alias("is_null"), (-as_column(number)).alias("negated")
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group. Ties get consecutive numbers."""
    return SlicedWindowFunction(
        F.count("*"),
        _sum_preceding_slices,
        lambda preceding_count, rows: F.zeroifnull(preceding_count)
        + F.row_number().over(rows),
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the group's cumulative sum through the current row, treating null as 0."""
    value = F.zeroifnull(as_column(value))

    def finish(preceding_sum: Column, rows: WindowSpec) -> Column:
        running_frame = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.zeroifnull(preceding_sum) + F.sum(value).over(running_frame)

    return SlicedWindowFunction(F.sum(value), _sum_preceding_slices, finish)


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over the whole group, e.g. as the denominator for each row's share."""

    def sum_over(column: ColumnOrName, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(full_frame)

    return SlicedWindowFunction(
        F.sum(value),
        sum_over,
        lambda carried, rows: F.coalesce(carried, sum_over(value, rows)),
    )


def lead_value(value: ColumnOrName, offset: int = 1) -> SlicedWindowFunction:
    """Get the value ``offset`` rows after the current row, or null past the end of the group."""
    # A group that continues from the previous slice occupies the first rows of this one.
    leading = F.array(
        *(
            F.max(F.when(F.col(OFFSET_COL) == i, as_column(value)))
            for i in range(offset)
        )
    )
    summary = F.struct(
        F.slice(leading, 1, F.least(F.count("*"), F.lit(offset)).cast("int")).alias(
            "values"
        ),
        F.count("*").alias("rows"),
    )

    def carry(own: Column, slices: WindowSpec) -> Column:
        next_values = F.flatten(
            F.collect_list(own["values"]).over(slices.rowsBetween(1, offset))
        )
        return F.struct(next_values.alias("values"), own["rows"].alias("rows"))

    def finish(carried: Column, rows: WindowSpec) -> Column:
        rows_past_end = (F.row_number().over(rows) + offset - carried["rows"]).cast(
            "int"
        )
        from_next_slice = F.when(
            rows_past_end > 0, F.get(carried["values"], rows_past_end - 1)
        )
        return from_next_slice.otherwise(F.lead(value, offset).over(rows))

    return SlicedWindowFunction(summary, carry, finish, leading_rows=offset)


def sort_into_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` into balanced range partitions and add ``SLICE_COL`` and ``OFFSET_COL``.

    The source partition ID breaks ties, so long runs of equal rows are split too. The slice count
    is fixed because AQE would otherwise coalesce these highly compressible slices. Spark resamples
    the range boundaries on every action, so persist or write the result before reusing it.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .withColumn(SLICE_COL, F.spark_partition_id())
        .withColumn(OFFSET_COL, F.monotonically_increasing_id() % 2**_OFFSET_BITS)
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **scans: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per window function in ``scans``, grouped by ``keys`` and sorted by ``order``.

    Null keys form their own group. ``order`` is ascending with nulls first; see :func:`descending`.
    Slice boundaries come from a sample, so each row's slice can be derived from the row alone. The
    summaries are then partial aggregates, and rows are shuffled once, or twice to look more than
    one row ahead.

    ``df`` is read several times and must be partitioned deterministically, as a file scan is.
    Materialize it first if it is expensive to compute.
    """
    slices = get_shuffle_partitions(df.sparkSession)
    row_count = df.count()
    # Break ties by content hash, then by partition ID for duplicate rows.
    order = [*map(as_column, order), _content_hash(df)]
    sort_fields = (
        expr.alias(f"rank_{i}")
        for i, expr in enumerate([*order, F.spark_partition_id()])
    )
    keyed_df = df.withColumn(
        _SORT_KEY_COL, F.struct(F.struct(F.lit(0), *keys).alias("group"), *sort_fields)
    )
    bounds_df = _compute_slice_bounds(keyed_df, row_count, slices)
    bounds = bounds_df.scalar()
    sliced = _with_slice_id(keyed_df, bounds, slices)

    # Only groups containing a boundary can span slices, so each slice has at most two summaries.
    boundary_groups = F.broadcast(
        bounds_df.select(F.explode("cuts.group").alias("_cut_group"))
    )
    spanning_df = keyed_df.join(
        boundary_groups,
        F.col(_SORT_KEY_COL)["group"] == F.col("_cut_group"),
        "left_semi",
    )
    spanning_df = _with_slice_id(spanning_df, bounds, slices)
    offset = F.when(F.col(_SORT_KEY_COL) == F.get(bounds, F.col(SLICE_COL) - 1), 0)
    if any(scan.leading_rows > 1 for scan in scans.values()):
        offset = (
            F.row_number().over(
                Window.partitionBy(*keys, SLICE_COL).orderBy(_SORT_KEY_COL)
            )
            - 1
        )
    carries = F.broadcast(
        _compute_carries(spanning_df.withColumn(OFFSET_COL, offset), keys, scans)
    )

    # AQE does not coalesce partitions created by ``repartitionById``, however small they are.
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    repartitioned = sliced.drop(_SORT_KEY_COL).repartitionById(
        min(num_tasks, slices), SLICE_COL
    )
    return _apply_carries(repartitioned, carries, keys, order, scans).select(
        *df.columns, *scans
    )


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    greatest_first: bool = False,
    slice_width: float | None = 10.0,
) -> DataFrame:
    """Rank the distinct non-null values of a column of finite numbers within each group.

    Returns the keys, the value, its frequency (``copies``), ``rank_no`` (with gaps after ties),
    ``dense_rank_no`` and the group's ``value_count``. Rows are pre-aggregated before the shuffle.
    Each slice covers a value range of ``slice_width``: by default at most 1,000 distinct amounts at
    cent precision. Pass None to skip slicing for low-cardinality columns.
    """
    sort_key = -F.col(value_col) if greatest_first else F.col(value_col)
    non_null_df = df.where(F.col(value_col).isNotNull())
    counts = non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    scans = {
        "_through": running_sum("copies"),
        "dense_rank_no": row_number(),
        "value_count": group_sum("copies"),
    }
    if slice_width is None:
        window = Window.partitionBy(*keys).orderBy(sort_key)
        null_carry = F.lit(None)
        ranked = counts.withColumns(
            {name: scan.finish(null_carry, window) for name, scan in scans.items()}
        )
    else:
        sliced = counts.withColumn(SLICE_COL, F.floor(sort_key / slice_width))
        ranked = _apply_carries(
            sliced, _compute_carries(sliced, keys, scans), keys, [sort_key], scans
        )
    rank = (F.col("_through") - F.col("copies") + 1).alias("rank_no")
    return ranked.select(
        *keys, value_col, "copies", rank, "dense_rank_no", "value_count"
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, greatest_first: bool = False
) -> DataFrame:
    """Add ``rank_no`` and ``dense_rank_no`` to each row; both are null for a null value."""
    # Structs with null fields compare equal, so null keys still join as a group.
    join_key = F.struct(*keys, value_col).alias("_tie")
    ranks = rank_distinct_values(df, keys, value_col, greatest_first).select(
        join_key, "rank_no", "dense_rank_no"
    )
    return join_lookup(
        df.select("*", join_key), scratch.materialize(ranks, "ranks"), ["_tie"]
    ).drop("_tie")


def explode_ranks(ranks: DataFrame) -> DataFrame:
    """Explode :func:`rank_distinct_values` output to one row per original row, adding ``row_no``.

    Long runs of ties are chunked and repartitioned across all tasks before the final explode.
    """

    def split_ranges(df: DataFrame, stride: int) -> DataFrame:
        starts = F.explode(F.sequence("row_no", "_last", F.lit(stride)))
        end = F.least("_last", F.col("row_no") + stride - 1)
        return df.withColumn("row_no", starts).withColumn("_last", end)

    ranges = ranks.withColumns(
        {"row_no": F.col("rank_no"), "_last": F.col("rank_no") + F.col("copies") - 1}
    )
    chunks = split_ranges(
        split_ranges(ranges.drop("copies", "value_count"), _PIECE_ROWS**2), _PIECE_ROWS
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(ranks.sparkSession), *chunks.columns
    )
    return split_ranges(repartitioned, 1).drop("_last")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slice_width: float | None = 10.0,
    **probabilities: float,
) -> DataFrame:
    """Return each group's ``value_count`` n and its value at rank ceil(p * n) for each named p."""
    ranks = rank_distinct_values(df, keys, value_col, slice_width=slice_width)
    rows_below, quantiles = F.col("rank_no") - 1, []
    for name, probability in probabilities.items():
        # Find the largest value with fewer than p * n rows below it, using integer arithmetic.
        numerator, denominator = (
            Fraction(probability).limit_denominator(10_000).as_integer_ratio()
        )
        is_candidate = (rows_below == 0) | (
            rows_below * denominator < F.col("value_count") * numerator
        )
        quantiles.append(F.max(F.when(is_candidate, F.col(value_col))).alias(name))
    return ranks.groupBy(*keys, "value_count").agg(*quantiles)


def _content_hash(df: DataFrame) -> Column:
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_cols, *map(F.isnull, hashable_cols))


def _compute_slice_bounds(keyed_df: DataFrame, rows: int, slices: int) -> DataFrame:
    """Return one row whose ``cuts`` array holds the bounds of up to ``slices`` balanced slices."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE * slices / max(rows, 1))
    sample = keyed_df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(_SORT_KEY_COL)).alias("sample")
    )
    stride = F.ceil(F.size("sample") / slices)
    bounds = F.filter("sample", lambda _, index: (index > 0) & (index % stride == 0))
    return scratch.materialize(sample.select(bounds.alias("cuts")), "cuts")


def _with_slice_id(keyed_df: DataFrame, bounds: Column, slices: int) -> DataFrame:
    """Add ``SLICE_COL``, the number of bounds at or below the row's sort key, by binary search."""
    # Materialized bounds have nullable fields. Cast once up front, as casting at every step would
    # generate too much code to compile.
    nullable_key = F.col(_SORT_KEY_COL).cast(
        keyed_df.schema[_SORT_KEY_COL].dataType.toNullable()
    )
    sliced = keyed_df.withColumns({_SORT_KEY_COL: nullable_key, SLICE_COL: F.lit(0)})
    for bit in reversed(range((slices - 1).bit_length())):
        candidate = F.col(SLICE_COL) + 2**bit
        reaches_bound = F.get(bounds, candidate - 1) <= F.col(_SORT_KEY_COL)
        sliced = sliced.withColumn(
            SLICE_COL, F.when(reaches_bound, candidate).otherwise(F.col(SLICE_COL))
        )
    # The explode blocks predicate pushdown, which would expand a filter at every search step.
    return sliced.withColumn(SLICE_COL, F.explode(F.array(SLICE_COL)))


def _sum_preceding_slices(own: Column, slices: WindowSpec) -> Column:
    return F.sum(own).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _compute_carries(
    rows: DataFrame, keys: Sequence[str], scans: Mapping[str, SlicedWindowFunction]
) -> DataFrame:
    """Compute per-slice carry values for groups that span multiple slices."""
    summaries = rows.groupBy(*keys, SLICE_COL).agg(
        *(scan.summary.alias(name) for name, scan in scans.items())
    )
    group_window = Window.partitionBy(*keys)
    carry_cols = [
        scan.carry(F.col(name), group_window.orderBy(SLICE_COL)).alias(
            f"_carried_{name}"
        )
        for name, scan in scans.items()
    ]
    carries = summaries.select(
        *keys, SLICE_COL, *carry_cols, F.count("*").over(group_window).alias("_slices")
    )
    return carries.where(F.col("_slices") > 1).drop("_slices")


def _apply_carries(
    rows: DataFrame,
    carries: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order)
    return join_group_aggregates(rows, carries, [*keys, SLICE_COL]).withColumns(
        {
            name: scan.finish(F.col(f"_carried_{name}"), slice_window)
            for name, scan in scans.items()
        }
    )
