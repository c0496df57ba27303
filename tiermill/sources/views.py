"""Expose DataFrames to Spark SQL as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, **tables: DataFrame) -> list[str]:
    """Register each DataFrame as a temporary view and return all temporary view names in the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return [
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    ]
