"""Process the four accident files through the raw, clean and results layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.operators.joins import join_lookup
from tiermill.operators.layout import union_all
from tiermill.operators.series import rank_by
from tiermill.plans.accidents.data import (
    ACCIDENT_ID_COL,
    accident_date,
    department,
    read_raw_tables,
)
from tiermill.plans.accidents.reports import persons_by_severity
from tiermill.plans.layers import LayerWriter, union_reports
from tiermill.session import run_concurrently


def write_clean_tables(
    writer: LayerWriter, raw: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write accidents with valid dates and their child rows, deduplicated and partitioned by year."""
    valid_df = raw["accidents"].where(accident_date().isNotNull()).distinct()
    accidents = writer.write_clean(
        "accidents", raw["accidents"], valid_df.withColumn("dep", department()), ["an"]
    )
    accident_years = accidents.select(ACCIDENT_ID_COL, "an")

    def write_child_table(name: str) -> DataFrame:
        raw_df = raw[name]
        matched_df = join_lookup(
            raw_df.distinct(),
            accident_years,
            [ACCIDENT_ID_COL],
            "inner",
            "large",
            key_source=raw_df,
        )
        return writer.write_clean(name, raw_df, matched_df, ["an"])

    child_names = [name for name in raw if name != "accidents"]
    child_dfs = run_concurrently(accidents.sparkSession, write_child_table, child_names)
    return {"accidents": accidents, **dict(zip(child_names, child_dfs))}


def build_accident_reports(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Report clean table row counts, accidents by year and department, and severity by weather."""
    accidents = clean["accidents"]
    total = F.count("*").alias("total")
    weather = persons_by_severity(accidents, clean["accident_persons"], "atm")
    row_counts = [
        df.agg(F.lit(name).alias("table_name"), total) for name, df in clean.items()
    ]
    return {
        "layer": union_all(row_counts).where(F.col("total") > 0),
        "year": accidents.groupBy("an").agg(total),
        "weather": weather.withColumnRenamed("persons", "total"),
        "department": accidents.groupBy("dep")
        .agg(total)
        .withColumn("rank_no", rank_by("total")),
    }


def accident_layers_end_to_end(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Load the four accident files into the raw and clean layers, then write the reports.

    ``source`` contains ``accidents.csv``, ``accident_places.csv``, ``accident_vehicles.csv`` and
    ``accident_persons.csv``, each a file or a directory.
    """
    writer = LayerWriter(target)
    source_dfs = read_raw_tables(spark, source)
    raw = run_concurrently(
        spark, lambda name: writer.write_raw(name, source_dfs[name]), source_dfs
    )
    clean = write_clean_tables(writer, dict(zip(source_dfs, raw)))
    results = writer.write_results(build_accident_reports(clean))
    return union_reports(results).select(
        "analysis", "group_key", "grav", "total", "rank_no"
    )
