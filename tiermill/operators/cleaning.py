"""Apply validation rules and report on the rows they reject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.functions.numbers import percent
from tiermill.functions.parsing import blank_to_null, parse_as
from tiermill.functions.predicates import all_of, any_of, is_false_or_null
from tiermill.operators.counting import RowCounter
from tiermill.operators.profiling import aggregate_with_labels


@dataclass(frozen=True)
class CleaningStep:
    """A step that filters rows by the ``test`` predicate, or deduplicates them if it is None."""

    name: str
    test: Column | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that remain after this step."""
        return df.distinct() if self.test is None else df.where(self.test)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select string columns cast to their declared types; blank or malformed values become null."""
    typed = F.struct(
        *(parse_as(name, dtype).alias(name) for name, dtype in types.items())
    )
    # A filter pushed below a plain projection would re-parse a field each time it references it.
    return df.select(F.inline(F.array(typed)))


def apply_cleaning_steps(
    df: DataFrame, steps: Sequence[CleaningStep]
) -> tuple[DataFrame, dict[str, RowCounter]]:
    """Return the cleaned DataFrame and row counters for the ``raw`` input and each step's output."""
    counter = RowCounter(df)
    counters = {"raw": counter}
    for step in steps:
        counter = counters[step.name] = RowCounter(step.apply(counter.table))
    return counter.table, counters


def cleaning_funnel(df: DataFrame, steps: Sequence[CleaningStep]) -> DataFrame:
    """Report in one scan how many rows are left after each step, starting with the ``raw`` rows."""
    steps = [CleaningStep("raw", F.lit(True)), *steps]
    dedup_index = next(
        (i for i, step in enumerate(steps) if step.test is None), len(steps)
    )
    failures = [
        F.when(is_false_or_null(s.test), i)
        for i, s in enumerate(steps)
        if s.test is not None
    ]
    first_failed_step = F.col("_fails_at")

    # Only shuffle column values for rows that reach the deduplication step.
    groups = (
        df.withColumn("_fails_at", F.coalesce(*failures, F.lit(len(steps))))
        .groupBy(
            first_failed_step,
            *(
                F.when(first_failed_step > dedup_index, F.col(name))
                for name in df.columns
            ),
        )
        .agg(F.count("*").alias("_copies"))
    )

    def count_remaining(step_index: int) -> Column:
        weight = F.col("_copies") if step_index < dedup_index else F.lit(1)
        return F.coalesce(
            F.sum(F.when(first_failed_step > step_index, weight)), F.lit(0)
        )

    report = {
        step.name: {
            "step_no": F.lit(i + 1),
            "rows_left": count_remaining(i),
            "rows_dropped": count_remaining(max(i - 1, 0)) - count_remaining(i),
            "discarded_pct": percent(
                count_remaining(0) - count_remaining(i), count_remaining(0)
            ),
        }
        for i, step in enumerate(steps)
    }
    return aggregate_with_labels(groups, "step_name", report).select(
        "step_no", "step_name", "rows_left", "rows_dropped", "discarded_pct"
    )


def rule_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Report in one scan how many rows each named rule keeps and discards independently."""
    report = {}
    for name, rule in rules.items():
        valid_count = F.count_if(rule)
        rejected_count = F.count("*") - valid_count
        report[name] = {
            "kept": valid_count,
            "discarded": rejected_count,
            "discarded_pct": percent(rejected_count, F.count("*")),
        }
    return aggregate_with_labels(df, "rule_set", report)


def get_rejected_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that do not pass all rules, with one flag per rule and ``any_failed``.

    A flag is true if its rule failed, false if it passed and null if it evaluated to null.
    """
    failure_flags = {flag: ~rule for flag, rule in rules.items()}
    rejected = df.where(is_false_or_null(all_of(*rules.values())))
    return rejected.withColumns(
        {**failure_flags, "any_failed": any_of(*failure_flags.values())}
    )


def audit_column_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count each string column's missing, parseable and malformed values for its declared type."""
    report = {}
    for name, dtype in types.items():
        text = blank_to_null(name)
        malformed = F.when(parse_as(name, dtype).isNull(), text)
        report[name] = {
            "missing": F.count("*") - F.count(text),
            "readable": F.count(text) - F.count(malformed),
            "unreadable": F.count(malformed),
            "first_unreadable": F.min(malformed),
        }
    return aggregate_with_labels(df, "column_name", report)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Ties are broken by the greatest remaining column values, so the result is deterministic.
    ``aggregates`` adds columns computed over all rows of the key. Partial aggregation means each
    task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max(F.struct(F.struct(*order_by).alias("_by"), *value_cols)).alias(
        "_best"
    )
    grouped = df.groupBy(*keys).agg(
        max_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(
        *keys, *aggregates, *(F.col("_best")[name].alias(name) for name in value_cols)
    )
