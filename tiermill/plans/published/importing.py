"""Import published files, without cleaning, into the Parquet tables that the reports read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.parsing import blank_to_null
from tiermill.operators.layout import union_all
from tiermill.plans.accidents.data import SCHEMAS, UPDATE_SCHEMA
from tiermill.plans.property_sales.data import LINE_SCHEMA
from tiermill.plans.ratings.data import MOVIE_SCHEMA, RATING_SCHEMA
from tiermill.plans.stations.feeds import read_poll_files
from tiermill.plans.taxi.data import read_monthly_files, read_zone_csv
from tiermill.plans.text.words import DOCUMENT_SCHEMA
from tiermill.session import run_concurrently
from tiermill.sources.delimited import (
    SEMICOLON_LATIN1,
    SPLITTABLE,
    STANDARD,
    CsvDialect,
)
from tiermill.sources.mapped import Source, read_source
from tiermill.sources.tables import overwrite_verified, table_path

TABLE_SCHEMAS = {
    **SCHEMAS,
    "accident_updates": UPDATE_SCHEMA,
    "property_lines": LINE_SCHEMA,
    "movie_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}

Reader = Callable[[SparkSession, str], DataFrame]


def published_files_import(
    spark: SparkSession,
    target: str,
    trips: str | None = None,
    zones: str | None = None,
    property_lines: str | None = None,
    accidents: str | None = None,
    accident_updates: str | None = None,
    ratings: str | None = None,
    movies: str | None = None,
    station_status: str | None = None,
    station_info: str | None = None,
    documents: str | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Import files in their standard formats into the ``target`` directory and return row counts.

    Each source is a path or glob; ``accidents`` is the directory of the four accident files, and
    ``documents`` are JSON Lines. ``columns`` maps column names to their source names where they
    differ, for sales, accidents, ratings, movies and documents. Only tables with a given source are
    overwritten, and a table is left unchanged if its file fails validation.
    """

    def make_reader(
        schema: str, dialect: CsvDialect = STANDARD, file_format: str = "csv"
    ) -> Reader:
        options = {
            "file_format": file_format,
            "columns": columns or {},
            **asdict(dialect),
        }
        return lambda session, path: read_source(
            session, Source(path, **options), schema
        )

    sources = {
        "taxi_trips": (trips, read_monthly_files),
        "taxi_zones": (zones, read_zone_csv),
        "property_lines": (property_lines, make_reader(LINE_SCHEMA)),
        "accident_updates": (
            accident_updates,
            make_reader(UPDATE_SCHEMA, SEMICOLON_LATIN1),
        ),
        "movie_ratings": (ratings, make_reader(RATING_SCHEMA, SPLITTABLE)),
        "movies": (movies, make_reader(MOVIE_SCHEMA)),
        "station_status_feed": (station_status, read_poll_files),
        "station_info_feed": (station_info, read_poll_files),
        "documents": (documents, make_reader(DOCUMENT_SCHEMA, file_format="json")),
    }
    for name, schema in SCHEMAS.items():
        sources[name] = accidents and f"{accidents}/{name}.csv", make_reader(
            schema, SEMICOLON_LATIN1
        )
    tables_to_import = [name for name, (path, _) in sources.items() if path]
    if not tables_to_import:
        raise ValueError("name at least one source to import")

    def import_table(name: str) -> DataFrame:
        path, reader = sources[name]
        written_df = overwrite_verified(reader(spark, path), table_path(target, name))
        return written_df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_all(run_concurrently(spark, import_table, tables_to_import))


def mapped_files_import(
    spark: SparkSession, sources: dict[str, dict], target: str
) -> DataFrame:
    """Import files with custom paths, formats and headers, and return per-column control totals.

    ``sources`` maps table names to the fields of a :class:`~tiermill.sources.mapped.Source`, such
    as ``{"movies": {"path": "films.csv", "columns": {"movieid": "film"}}}``. Empty CSV strings
    become null. A table is left unchanged if its file fails validation. ``value_total`` is the sum
    of a numeric column or the total byte length of a string column, for reconciliation with the
    publisher's totals.
    """
    if not sources or sources.keys() - TABLE_SCHEMAS.keys():
        raise ValueError(f"name sources for some of the tables {sorted(TABLE_SCHEMAS)}")

    def import_table(name: str) -> DataFrame:
        source = Source(**sources[name])
        df = read_source(spark, source, TABLE_SCHEMAS[name])
        if source.format_of(source.path) == "csv":
            string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
            df = df.withColumns(
                {column: blank_to_null(column) for column in string_cols}
            )
        written_df = overwrite_verified(df, table_path(target, name))
        return _summarize_columns(written_df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, import_table, sources))


def _summarize_columns(df: DataFrame) -> DataFrame:
    def build_column_stats(name: str, dtype: str) -> Column:
        numeric_value = F.octet_length(name) if dtype == "string" else F.col(name)
        value_to_sum = (
            numeric_value.cast("decimal(20)") if dtype == "bigint" else numeric_value
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("value_count"),
            F.sum(value_to_sum).cast("double").alias("value_total"),
        )

    column_stats = F.array(
        *(build_column_stats(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
