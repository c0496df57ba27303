"""Column statistics and key skew profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions.numbers import percent
from tiermill.operators.ordered import exact_quantiles
from tiermill.operators.ranking import top_k


def aggregate_with_labels(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several labeled rows of global aggregates in a single pass.

    ``aggs_by_label`` maps each ``label_col`` value to that row's named aggregates. Every label gets
    a row, even if ``df`` is empty.
    """
    row_structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        for label, aggs in aggs_by_label.items()
    ]
    return df.agg(F.array(*row_structs).alias("rows")).select(F.inline_outer("rows"))


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 if all are equal."""
    return F.stddev_samp(column) * (F.min(column) < F.max(column)).cast("int")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one typed row per numeric column: count, mean, standard deviation, min and max."""
    aggs_by_column = {
        name: {
            "value_count": F.count(name),
            "mean_value": F.avg(name),
            "stddev_value": sample_stddev(name),
            "min_value": F.min(name).cast("double"),
            "max_value": F.max(name).cast("double"),
        }
        for name in columns
    }
    return aggregate_with_labels(df, "column_name", aggs_by_column)


def quartile_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: count, min, max and quartiles, without interpolation.

    These are computed from value frequencies. For highly repetitive values such as amounts, that is
    exact and cheaper than quantile sketches, which a single task would have to merge.
    """
    doubles = df.select(*(F.col(name).cast("double") for name in columns))
    unpivoted = doubles.unpivot([], list(columns), "column_name", "value")
    probabilities = {
        "min_value": 0,
        "q25": 0.25,
        "q50": 0.5,
        "q75": 0.75,
        "max_value": 1,
    }
    summary = exact_quantiles(unpivoted, ["column_name"], "value", **probabilities)
    column_names = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    return column_names.join(summary, "column_name", "left").fillna(0, ["value_count"])


def profile_key_skew(df: DataFrame, key: str, top_n: int = 10) -> DataFrame:
    """Return the most frequent ``key`` values with their row share and ratio to the mean count."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    totals = counts.agg(
        F.struct(F.sum("row_count").alias("rows"), F.count("*").alias("values"))
    )
    top_keys = top_k(counts, [F.desc("row_count"), F.asc_nulls_last(key)], top_n)
    return top_keys.withColumn("all", totals.scalar()).select(
        "place",
        F.col(key).cast("string").alias("key_value"),
        "row_count",
        percent("row_count", "all.rows").alias("share_pct"),
        (F.col("row_count") / (F.col("all.rows") / F.col("all.values"))).alias(
            "ratio_to_mean"
        ),
    )
