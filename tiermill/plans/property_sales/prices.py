"""Price and turnover reports by property type, location and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import money_sum, rounded_mean
from tiermill.functions.predicates import all_positive
from tiermill.functions.times import month_start
from tiermill.operators.cleaning import deduplicate_by_key, cast_columns
from tiermill.operators.ordered import exact_quantiles
from tiermill.operators.series import previous_period_value, rank_by
from tiermill.plans.property_sales.data import (
    DEPARTMENT_COL,
    FIELD_TYPES,
    PROPERTY_TYPE_COL,
    PRICE_COL,
    clean_residential_sales,
    read_property_lines,
)


def property_price_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential sales by type, with mean and approximate median price per square metre."""
    return (
        clean_residential_sales(read_property_lines(spark, data_dir))
        .groupBy(PROPERTY_TYPE_COL)
        .agg(
            F.count("*").alias("sale_count"),
            rounded_mean("prix_m2", decimals=0).alias("mean_prix_m2"),
            F.percentile_approx("prix_m2", 0.5).alias("median_prix_m2"),
        )
    )


def department_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's mean price per square metre with its previous month with sales."""
    monthly_prices = (
        clean_residential_sales(read_property_lines(spark, data_dir))
        .dropna(subset=["date_mutation", DEPARTMENT_COL])
        .groupBy(DEPARTMENT_COL, month_start("date_mutation").alias("sale_month"))
        .agg(F.count("*").alias("sale_count"), F.avg("prix_m2").alias("mean_prix_m2"))
    )
    return monthly_prices.withColumns(
        {
            "previous_month": previous_period_value(
                "sale_month", "sale_month", [DEPARTMENT_COL]
            ),
            "previous_mean": previous_period_value(
                "mean_prix_m2", "sale_month", [DEPARTMENT_COL]
            ),
        }
    ).withColumn("price_ratio", F.col("mean_prix_m2") / F.col("previous_mean"))


def commune_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes within each department and year by exact median price per square metre."""
    sales = (
        clean_residential_sales(read_property_lines(spark, data_dir))
        .dropna(subset=["date_mutation", DEPARTMENT_COL, "nom_commune"])
        .withColumn("sale_year", F.year("date_mutation"))
    )
    group_cols = [DEPARTMENT_COL, "nom_commune", "sale_year"]
    # No slicing needed: a group of any size has fewer than 50,000 distinct whole-euro prices.
    medians = exact_quantiles(
        sales, group_cols, "prix_m2", slice_width=None, median_prix_m2=0.5
    )
    rank = rank_by("median_prix_m2", [DEPARTMENT_COL, "sale_year"])
    return medians.withColumnRenamed("value_count", "sale_count").withColumn(
        "rank_no", rank
    )


def department_market_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale count and turnover by department and year, across all property types.

    Lines are deduplicated by sale ID, since summing them would count a bulk sale hundreds of times.
    Among a sale's lines with a date, a department and a positive price, the highest-priced is kept.
    """
    fields = ("id_mutation", PRICE_COL, "date_mutation", DEPARTMENT_COL)
    lines = cast_columns(
        read_property_lines(spark, data_dir),
        {name: FIELD_TYPES[name] for name in fields},
    )
    sales = deduplicate_by_key(
        lines.dropna(subset=["date_mutation", DEPARTMENT_COL]).where(
            all_positive(PRICE_COL)
        ),
        ["id_mutation"],
        [PRICE_COL],
        line_count=F.count("*"),
    )
    return sales.groupBy(
        DEPARTMENT_COL, F.year("date_mutation").alias("sale_year")
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("line_count").alias("line_count"),
        money_sum(PRICE_COL).alias("turnover"),
    )
