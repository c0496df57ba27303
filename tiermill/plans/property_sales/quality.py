"""Data quality checks and cleaning for the raw property lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.custom import apply_pandas_udf, apply_udf, assert_column_equals
from tiermill.functions.parsing import parse_as
from tiermill.operators.cleaning import (
    deduplicate_by_key,
    cleaning_funnel,
    audit_column_types,
)
from tiermill.plans.property_sales.data import (
    AREA_COL,
    FIELD_TYPES,
    PROPERTY_TYPE_COL,
    PRICE_COL,
    monthly_cleaning_steps,
    read_property_lines,
    select_sale_fields,
)


def property_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that cannot be cast to their declared type and would silently become null."""
    non_string_types = {
        name: dtype for name, dtype in FIELD_TYPES.items() if dtype != "string"
    }
    return audit_column_types(read_property_lines(spark, data_dir), non_string_types)


def property_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count after each cleaning step and the cumulative share dropped."""
    return cleaning_funnel(
        select_sale_fields(read_property_lines(spark, data_dir)),
        monthly_cleaning_steps(),
    )


def property_one_line_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sale ID so each price counts once, keeping the largest line by built area."""
    lines = read_property_lines(spark, data_dir).select(
        "id_mutation",
        parse_as(AREA_COL, "double").alias("built_area"),
        "date_mutation",
        PRICE_COL,
        PROPERTY_TYPE_COL,
        "id_parcelle",
    )
    return deduplicate_by_key(
        lines, ["id_mutation"], ["built_area"], line_count=F.count("*")
    )


def street_names_upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase street names with a Python UDF, a pandas UDF and the Spark built-in.

    Use this pattern to validate a UDF before relying on it or replacing it with a built-in: the job
    fails on the first row where either UDF's result differs from Spark's.
    """

    def uppercase_batch(names: pd.Series) -> pd.Series:
        # Valid text never contains a lone surrogate, so it is a safe delimiter for a batched call.
        return pd.Series("\ud800".join(names).upper().split("\ud800"))

    street_col = "adresse_nom_voie"
    variants = read_property_lines(spark, data_dir).select(
        "id_mutation",
        street_col,
        apply_udf(street_col, str.upper, "string").alias("upper_by_row"),
        apply_pandas_udf(street_col, uppercase_batch, "string").alias("upper_by_batch"),
        F.upper(street_col).alias("upper_native"),
    )
    return variants.withColumns(
        {
            name: assert_column_equals(F.col(name), F.col("upper_native"), name)
            for name in ("upper_by_row", "upper_by_batch")
        }
    )
