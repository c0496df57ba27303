"""Compare Spark results with DuckDB query results over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.session import run_concurrently


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def assert_job_matches_sql(
    spark: SparkSession, job: Callable[..., DataFrame], data_dirs: list[str], sql: str
) -> None:
    """Check a job against a SQL query on each directory concurrently, in separate sessions."""

    def check_data_dir(data_dir: str) -> None:
        assert_matches_sql(job(spark.newSession(), data_dir), data_dir, sql)

    run_concurrently(spark, check_data_dir, data_dirs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as a string, before or after the DataFrame is executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        is_list = pa.types.is_list(arrow_type)
        return f"list of {arrow_type.value_type}" if is_list else str(arrow_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_close(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-11, abs_tol=1e-13)
    return value == expected
