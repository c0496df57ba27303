"""Load the published property CSV into clean, verified Parquet tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.parsing import blank_to_null
from tiermill.operators.cleaning import apply_cleaning_steps
from tiermill.operators.counting import RowCounter
from tiermill.operators.layout import union_all
from tiermill.plans.property_sales.data import (
    DEPARTMENT_COL,
    FIELD_TYPES,
    PROPERTY_TYPE_COL,
    PRICE_COL,
    clean_residential_sales,
    monthly_cleaning_steps,
    price_per_m2,
    read_property_csv,
    select_sale_fields,
)
from tiermill.sources.quarantine import load_with_quarantine, split_line
from tiermill.sources.tables import overwrite_verified

log = logging.getLogger(__name__)


def property_ingest_by_department(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Load residential sales from raw CSV into a table partitioned by department."""
    line_counter = RowCounter(read_property_csv(spark, source))
    written_df = overwrite_verified(
        clean_residential_sales(line_counter.table), target, [DEPARTMENT_COL]
    )
    log.info(
        "%d lines before cleaning, %d sales after",
        line_counter.rows,
        written_df.count(),
    )
    return written_df


def property_ingest_by_month(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Drop nulls, duplicates and outliers from raw CSV and write it partitioned by month number."""
    clean_df, step_counters = apply_cleaning_steps(
        select_sale_fields(read_property_csv(spark, source)), monthly_cleaning_steps()
    )
    sales = clean_df.select("*", price_per_m2(), F.month("date_mutation").alias("mois"))
    written_df = overwrite_verified(sales, target, ["mois"])

    for step, counter in step_counters.items():
        log.info("%s: %d rows", step, counter.rows)
    log.info("rows per month: %s", dict(written_df.groupBy("mois").count().collect()))
    for property_type, count, mean in (
        written_df.groupBy(PROPERTY_TYPE_COL)
        .agg(F.count("*"), F.avg("prix_m2"))
        .collect()
    ):
        log.info(
            "%s: %d sales at a mean of %.0f euros per m²", property_type, count, mean
        )
    return written_df


def property_csv_quarantine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load CSV into a typed table, quarantine malformed lines, and return each line's outcome."""
    loaded_df, quarantined_df = load_with_quarantine(spark, source, target, FIELD_TYPES)
    sale_id = blank_to_null(split_line("line", ["first"])["first"]).alias("id_mutation")
    detail_cols = ("date_mutation", PRICE_COL, "adresse_nom_voie")
    return union_all(
        [
            quarantined_df.select(
                sale_id, F.col("reason").alias("outcome"), "bad_column"
            ),
            loaded_df.select(
                "id_mutation", F.lit("loaded").alias("outcome"), *detail_cols
            ),
        ]
    )
