"""Read source files with varying formats and schemas, and map them to a target schema."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tiermill.errors import DataCheckError
from tiermill.functions.parsing import cast_or_fail
from tiermill.operators.layout import union_all
from tiermill.session import run_concurrently
from tiermill.sources.delimited import CsvDialect, read_csv, read_header, text_schema
from tiermill.sources.storage import require_paths

_TEXT_EXTENSION_PATTERN = re.compile(r"\.(csv|json)l?(\.\w+)?$", re.IGNORECASE)


@dataclass(frozen=True)
class Source:
    """The location and format of a table's source files.

    ``path`` is a file, directory or glob pattern. ``file_format`` is ``csv``, ``json`` (JSON Lines)
    or ``parquet``; by default it is inferred from each path's extension, falling back to Parquet.
    ``columns`` maps target column names to source column names where they differ.
    """

    path: str
    file_format: str | None = None
    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = True
    columns: Mapping[str, str] = field(default_factory=dict)

    def format_of(self, path: str) -> str:
        """Return the file format of a matched path."""
        extension_match = _TEXT_EXTENSION_PATTERN.search(path)
        return self.file_format or (
            extension_match[1].lower() if extension_match else "parquet"
        )


def read_source(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read all paths matching ``source.path`` using :func:`read_paths`."""
    return read_paths(spark, require_paths(spark, source.path), source, schema)


def read_paths(
    spark: SparkSession,
    paths: list[str],
    source: Source,
    schema: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read source files into one DataFrame with exactly the columns and types of ``schema``.

    Columns are resolved by name (case-insensitively for CSV and Parquet), and extra columns are
    dropped. Each path may have its own format and schema. A file is rejected if it lacks a column
    that is not ``optional``, has a malformed record, or has a value that cannot be cast to the
    target type. Fields missing from a JSON record are null.
    """
    target_schema = StructType.fromDDL(schema)
    source_names = {
        name: source.columns.get(name, name) for name in target_schema.names
    }
    dialect = CsvDialect(source.separator, source.encoding, source.multiline)

    def detect_layout(path: str) -> tuple[str, StructType]:
        match source.format_of(path):
            case "csv":
                return "csv", text_schema(read_header(spark, path, dialect))
            case "json":
                return "json", text_schema(source_names.values())
            case file_format:
                return file_format, spark.read.format(file_format).load(path).schema

    def read_group(
        file_format: str, file_schema: StructType, group_paths: list[str]
    ) -> DataFrame:
        fields_by_name = {
            file_field.name.lower(): file_field for file_field in file_schema
        }

        def resolve_column(target_field: StructField) -> Column:
            if source_field := fields_by_name.get(
                source_names[target_field.name].lower()
            ):
                return cast_or_fail(source_field, target_field.dataType)
            if target_field.name in optional:
                return F.lit(None).cast(target_field.dataType)
            raise DataCheckError(
                f"{group_paths[0]} lacks the column {source_names[target_field.name]}"
            )

        columns = [
            resolve_column(target_field).alias(target_field.name)
            for target_field in target_schema
        ]
        if file_format == "csv":
            return read_csv(spark, group_paths, file_schema, dialect).select(columns)
        reader = spark.read.options(
            mode="FAILFAST", encoding=source.encoding, lineSep="\n"
        )
        return reader.load(group_paths, file_format, file_schema).select(columns)

    paths_by_layout = defaultdict(list)
    for path, layout in zip(paths, run_concurrently(spark, detect_layout, paths)):
        paths_by_layout[layout].append(path)
    return union_all(
        read_group(*layout, group_paths)
        for layout, group_paths in paths_by_layout.items()
    )
