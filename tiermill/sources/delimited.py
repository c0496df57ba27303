"""Read and write CSV files with a header, compressed or uncompressed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiermill.functions.parsing import cast_or_fail

# A Unicode non-character. Using it as nullValue distinguishes a quoted empty field from a
# missing one; Spark would otherwise read both as null.
_SENTINEL_CHAR = "\uffff"
_STRICT_OPTIONS = {
    "enforceSchema": False,
    "columnPruning": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "nullValue": _SENTINEL_CHAR,
}


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings for a source. Quotes inside a field are doubled, as in RFC 4180.

    ``multiline`` allows line breaks inside quoted fields. Multiline files, like gzip files, are not
    splittable and are read by one task each, so disable it for large numeric files.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = True

    def options(self) -> dict[str, str | bool]:
        """Return the Spark options shared by the CSV reader and writer."""
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "multiLine": self.multiline,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


STANDARD = CsvDialect()
SPLITTABLE = CsvDialect(multiline=False)
SEMICOLON_LATIN1 = CsvDialect(separator=";", encoding="ISO-8859-1")


def text_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_header(
    spark: SparkSession, path: str, dialect: CsvDialect = STANDARD
) -> list[str]:
    """Return the column names of a file, or of the first file in a directory."""
    return spark.read.options(**dialect.options()).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    dialect: CsvDialect = STANDARD,
) -> DataFrame:
    """Read CSV with an explicit schema, failing the job rather than silently losing data.

    A file is rejected if its header differs from the schema, since Spark binds columns by position.
    It is also rejected if it has a record with the wrong field count, an unclosed quote that spans
    later records, or a value that cannot be cast. To load the valid lines of a corrupt file, use
    :mod:`tiermill.sources.quarantine`.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(text_schema(target_schema.names)).options(
        **dialect.options(), **_STRICT_OPTIONS
    )
    raw_df = reader.csv(path)
    # An unclosed quote in the last field passes the field count check but consumes the rest of the file.
    record_pattern = (
        f"(?>.*?{re.escape(dialect.separator)}){{{max(len(target_schema) - 1, 1)}}}"
    )
    has_unclosed_quote = raw_df[len(target_schema) - 1].rlike(rf"\n{record_pattern}")
    # Including the file name also blocks predicate pushdown, which could hide bad records from the checks.
    error_message = F.concat(F.lit("a quote is left open in "), F.input_file_name())
    validated_df = raw_df.where(
        F.when(has_unclosed_quote, F.raise_error(error_message)).otherwise(True)
    )
    typed_columns = (
        cast_or_fail(raw, target.dataType)
        for raw, target in zip(raw_df.schema, target_schema)
    )
    return validated_df.select(*typed_columns)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = STANDARD,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with schema inference, which takes an extra pass and suits small lookup tables.

    Columns in ``as_text`` stay strings even if they look numeric, so ``01000`` keeps its leading zero.
    """
    reader = spark.read.options(**dialect.options(), nullValue=_SENTINEL_CHAR)
    inferred_df = reader.csv(path, inferSchema=True)
    string_columns = {name.lower() for name in as_text}
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_columns
            else field
        )
        for field in inferred_df.schema
    ]
    return (
        inferred_df
        if fields == inferred_df.schema.fields
        else reader.csv(path, StructType(fields))
    )


def write_csv(
    df: DataFrame, path: str, dialect: CsvDialect = STANDARD, compression: str = "none"
) -> None:
    """Overwrite a directory with CSV files whose strings round-trip through :func:`read_csv`."""
    df.write.mode("overwrite").options(
        **dialect.options(), compression=compression
    ).csv(path)
