"""Load corrupt CSV without silent data loss: every line goes to a typed or a quarantine table."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.errors import DataCheckError
from tiermill.functions import ColumnOrName
from tiermill.functions.parsing import parse_as
from tiermill.operators.counting import RowCounter
from tiermill.session import run_concurrently
from tiermill.sources.delimited import SPLITTABLE, text_schema
from tiermill.sources.storage import next_version
from tiermill.sources.tables import read_with_schema

log = logging.getLogger(__name__)

# With two Unicode non-characters as the separator and quoting disabled, the CSV reader returns
# whole lines. Unlike the text reader, it still validates and skips the header of every file.
_RAW_LINE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "sep": "\uffff\ufffe",
    "quote": "",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


class QuarantineResult(NamedTuple):
    """Valid typed rows, and rejected rows with ``line``, ``file``, ``reason`` and ``bad_column``."""

    loaded: DataFrame
    quarantine: DataFrame


def load_with_quarantine(
    spark: SparkSession, source: str, target: str, column_types: Mapping[str, str]
) -> QuarantineResult:
    """Route comma-separated lines to the ``loaded`` and ``quarantine`` tables under ``target``.

    A line is ``malformed`` unless it has one field per entry of ``column_types`` with all quotes
    closed. A well-formed line is ``unreadable`` if a field cannot be parsed as its type. Lines are
    validated independently, so an unclosed quote cannot affect the next line. A file with a
    mismatched header fails the load. Both tables are replaced together, and only if their row
    counts add up to the input line count.
    """
    validated_df = _validate_lines(
        _read_data_lines(spark, source, list(column_types)), column_types
    )
    input_counter = RowCounter(validated_df)
    is_valid = F.col("reason").isNull()
    tables = {
        "loaded": input_counter.table.where(is_valid).select("typed.*"),
        "quarantine": validated_df.where(~is_valid).drop("typed"),
    }
    with next_version(spark, target) as staging_path:

        def write_and_count(name: str) -> int:
            tables[name].write.parquet(f"{staging_path}/{name}", mode="overwrite")
            return read_with_schema(
                spark, f"{staging_path}/{name}", tables[name].schema
            ).count()

        loaded_count, quarantined_count = run_concurrently(
            spark, write_and_count, tables
        )
        if loaded_count + quarantined_count != input_counter.rows:
            raise DataCheckError(
                f"stored {loaded_count} + {quarantined_count} of {input_counter.rows} lines"
            )
    log.info("%d lines loaded, %d in quarantine", loaded_count, quarantined_count)
    return QuarantineResult(
        *(
            read_with_schema(spark, f"{target}/{name}", df.schema)
            for name, df in tables.items()
        )
    )


def split_line(line: ColumnOrName, column_names: list[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings with the given names."""
    options = {name: str(value) for name, value in SPLITTABLE.options().items()}
    return F.from_csv(line, text_schema(column_names).toDDL(), options)


def _read_data_lines(
    spark: SparkSession, source: str, column_names: list[str]
) -> DataFrame:
    first_row = spark.read.text(source).first()
    header = first_row.value if first_row else ""
    if next(csv.reader([header])) != column_names:
        raise DataCheckError(
            f"the CSV header of {source} differs from the schema: {header}"
        )
    lines_df = (
        spark.read.schema(text_schema([header]))
        .options(**_RAW_LINE_OPTIONS)
        .csv(source)
    )
    return lines_df.select("*", "_metadata.file_path").toDF("line", "file")


def _validate_lines(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add each line's ``typed`` fields, plus ``reason`` and ``bad_column`` for invalid lines."""

    def evaluate_once(value: Column) -> Column:
        # Spark inlines a plain expression into every filter that uses it, but not a generator.
        return F.explode(F.array(value))

    is_well_formed = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(column_types) - 1}}}\z"
    )
    fields, typed = F.col("fields"), F.col("typed")
    parsed_values = F.struct(
        *(
            parse_as(fields[name], dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )
    parse_failures = [
        F.when((fields[name] != "") & typed[name].isNull(), name)
        for name, dtype in column_types.items()
        if dtype != "string"
    ]
    reason = F.when(fields.isNull(), "malformed").when(
        F.isnotnull("bad_column"), "unreadable"
    )
    return (
        lines_df.withColumn(
            "fields",
            evaluate_once(
                F.when(is_well_formed, split_line("line", list(column_types)))
            ),
        )
        .withColumn("typed", evaluate_once(parsed_values))
        .withColumn(
            "bad_column", F.coalesce(*parse_failures, F.lit(None).cast("string"))
        )
        .select("typed", "line", "file", reason.alias("reason"), "bad_column")
    )
