"""Test that file and database sources round-trip data losslessly and reject invalid input."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_sorted_tuples
from tests.tables import EDGE_CASE_STRINGS
from tiermill.errors import DataCheckError
from tiermill.functions.documents import parse_json_object
from tiermill.sources import storage, tables
from tiermill.sources.delimited import read_csv, read_csv_inferred, write_csv
from tiermill.sources.formats import write_copies
from tiermill.sources.lines import read_lines, read_whole_files, write_lines
from tiermill.sources.storage import stored_bytes
from tiermill.sources.tables import overwrite
from tiermill.sources.views import register_views


@pytest.fixture
def texts(spark):
    values = [*EDGE_CASE_STRINGS, "a\r\nb", "a\rb", '"']
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


@pytest.fixture(scope="module")
def database(spark):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return "jdbc:derby:memory:tests;create=true"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip(spark, texts, tmp_path, compression):
    write_csv(texts, str(tmp_path), compression=compression)
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), texts.schema)
    ) == to_sorted_tuples(texts)
    assert to_sorted_tuples(
        read_csv_inferred(spark, str(tmp_path))
    ) == to_sorted_tuples(texts)


@pytest.mark.parametrize("header", ["a,c,b", "a,b", "a,b,c,d"])
def test_read_csv_rejects_header_mismatch_despite_column_pruning(
    spark, tmp_path, header
):
    (tmp_path / "rows.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), "a int, b int, c int").select("a").collect()


# These records are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    "record", ["1,x", "1,x,y,z", '1,"x,y', '1,x,"y', "one,x,y", "1.5,x,y"]
)
def test_read_csv_rejects_malformed_record_despite_filter(spark, tmp_path, record):
    (tmp_path / "file.csv").write_text(f"a,b,c\n{record}\n2,x,y\n3,x,y\n")
    with pytest.raises(Exception, match="MALFORMED|quote is left open|cannot hold"):
        read_csv(spark, str(tmp_path), "a int, b string, c string").where(
            "c = 'y'"
        ).collect()


def test_read_csv_parses_quoted_numbers_and_empty_values(spark, tmp_path):
    (tmp_path / "file.csv").write_text('"a","b"\n"1",""\n"2.0"," 3"\n')
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), "a int, b int")) == [
        (1, None),
        (2, 3),
    ]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_overwrite_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch, renames
):
    path = str(tmp_path / "table")
    remaining_renames = [storage.rename] * renames
    overwrite(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "rename", lambda *args: remaining_renames.pop()(*args))
        overwrite(spark.range(2), path)
    with pytest.raises(Exception, match="refused"):
        overwrite(
            spark.range(3).selectExpr("bigint(raise_error('refused')) AS id"), path
        )
    assert spark.read.parquet(path).count() == (2 if renames == 2 else 1)
    assert overwrite(spark.range(4), path).count() == 4
    assert sorted(child.name for child in tmp_path.iterdir()) == [
        ".table.spare",
        "table",
    ]


def test_schema_inference_keeps_requested_columns_as_strings(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("postcode,people\n01000,42\n")
    assert read_csv_inferred(spark, str(tmp_path), as_text=["postcode"]).first() == (
        "01000",
        42,
    )


def test_write_lines_outputs_one_line_per_row(spark, texts, tmp_path):
    write_lines(texts, str(tmp_path))
    lines = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert len(lines) == texts.count()
    assert to_sorted_tuples(
        read_lines(spark, str(tmp_path), texts.schema)
    ) == to_sorted_tuples(texts)


def test_read_whole_files_returns_one_document_per_file(spark, tmp_path):
    (tmp_path / "a.json").write_text('{\n  "data": {"ids": [1, 2]}\n}')
    # Simulate a truncated response.
    (tmp_path / "b.json").write_text('{"data": {"ids": [3]}')
    ids = parse_json_object("text", "struct<data struct<ids array<int>>>")["data"][
        "ids"
    ]
    assert to_sorted_tuples(read_whole_files(spark, str(tmp_path)).select(ids)) == [
        (None,),
        ([1, 2],),
    ]


def test_all_formats_preserve_nulls_and_microseconds(spark, tmp_path):
    rows = [(datetime(2024, 3, 10, 2, 30, 0, 123_456), 0.1), (None, 1e-9), (None, None)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, amount double")
    format_codecs = [
        ("csv", "gzip"),
        ("json", "none"),
        ("parquet", "zstd"),
        ("orc", "zstd"),
    ]
    for copy in write_copies(df, str(tmp_path), format_codecs):
        assert to_sorted_tuples(copy.read(spark, df.schema)) == to_sorted_tuples(df)
        part_files = (tmp_path / os.path.basename(copy.path)).glob("part-*")
        assert stored_bytes(spark, copy.path) == sum(
            part.stat().st_size for part in part_files
        )


def test_overwrite_preserves_string_partition_values_and_drops_old_partitions(
    spark, tmp_path
):
    schema = "department string, sales int"
    tables.overwrite(
        spark.createDataFrame([("99", 0)], schema), str(tmp_path), ["department"]
    )
    df = spark.createDataFrame([("01", 1), ("1", 2), (None, 3)], schema)
    assert to_sorted_tuples(
        tables.overwrite_verified(df, str(tmp_path), ["department"])
    ) == to_sorted_tuples(df)


def test_verify_stored_table_detects_missing_rows_and_columns(spark, texts, tmp_path):
    tables.overwrite(texts.drop("text"), str(tmp_path))
    stored_df = tables.read_with_schema(spark, str(tmp_path), texts.schema)
    with pytest.raises(DataCheckError, match="rows instead of 1000"):
        tables.verify_stored_table(stored_df, str(tmp_path), 1000)
    with pytest.raises(DataCheckError, match="has the columns"):
        tables.verify_stored_table(stored_df, str(tmp_path), texts.count())


@pytest.mark.parametrize(("task_size", "least_files"), [("64m", 2), ("32k", 8)])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, tmp_path, task_size, least_files
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    df = session.range(100_000, numPartitions=8).withColumn(
        "month", F.col("id") % 100 == 0
    )
    tables.overwrite(df, str(tmp_path), ["month"])
    assert len(list(tmp_path.glob("month=false/part-*"))) >= least_files


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "a"), (2**40, "b")]])
def test_from_values_applies_declared_schema(spark, rows):
    df = tables.from_values(spark, rows, "n bigint, label string")
    assert (df.dtypes, to_sorted_tuples(df)) == (
        [("n", "bigint"), ("label", "string")],
        rows,
    )


def test_registered_views_are_listed_and_queryable(spark, texts):
    assert "notes" in register_views(spark, notes=texts)
    assert spark.sql("SELECT * FROM notes").count() == texts.count()
