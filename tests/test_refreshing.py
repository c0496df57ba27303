"""Test that upserts and incremental loads write only changes and can be rerun if interrupted."""

import os
import shutil
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import tiermill
from tests.comparing import get_physical_plan, to_sorted_tuples
from tests.tables import trip, write_table
from tiermill.errors import DataCheckError
from tiermill.plans.taxi import files
from tiermill.sources import catalog
from tiermill.sources.incremental import replace_deliveries

SCHEMA = "id int, note string, year int"
INITIAL_ROWS = [
    (1, "a", 2020),
    (2, "b", 2020),
    (3, "c", 2021),
    (4, "typo", 2202),
    (5, "undated", None),
]
UPDATE_ROWS = [
    (1, None, 2020),
    (4, "fixed", 2022),
    (5, "dated", 2020),
    (6, "new", 2022),
]
MERGED_ROWS = sorted([*UPDATE_ROWS, *INITIAL_ROWS[1:3]])

CRASH_DURING_SWAP_SCRIPT = """
import os
from tiermill import cli
from tiermill.sources import catalog

def die_with_a_year_missing(spark, entry, table, partition_by):
    year = spark.read.parquet(f"{entry}/pending/content").dropna(subset="an").first().an
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (an = {year})")
    os._exit(9)

catalog._publish = die_with_a_year_missing
cli.main()
"""


def get_data_file_mtimes(directory, pattern="**"):
    return {
        path: path.stat().st_mtime_ns for path in directory.glob(f"{pattern}/part-*")
    }


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path))
    return name


@pytest.fixture
def table(spark, database):
    catalog.create_table(
        spark.createDataFrame(INITIAL_ROWS, SCHEMA), f"{database}.events", "year"
    )
    return f"{database}.events"


def merge_and_read(spark, table, rows):
    catalog.upsert(spark.createDataFrame(rows, SCHEMA), table, ["id"], "year")
    return to_sorted_tuples(spark.table(table))


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    mtimes_before = get_data_file_mtimes(tmp_path, "events.parquet/year=2021")
    assert merge_and_read(spark, table, UPDATE_ROWS) == MERGED_ROWS
    assert get_data_file_mtimes(tmp_path, "events.parquet/year=2021") == mtimes_before
    partitions = ["year=2020", "year=2021", "year=2022"]
    assert (
        sorted(path.name for path in tmp_path.glob("events.parquet/year=*"))
        == partitions
    )
    assert [
        row[0] for row in to_sorted_tuples(spark.sql(f"SHOW PARTITIONS {table}"))
    ] == partitions


def test_upsert_is_idempotent_and_ignores_empty_input(spark, table):
    assert [
        merge_and_read(spark, table, rows) for rows in (UPDATE_ROWS, UPDATE_ROWS, [])
    ] == [MERGED_ROWS] * 3


@pytest.mark.parametrize(
    "rows", [[(None, "who", 2020)], [(9, "this", 2020), (9, "that", 2021)]]
)
def test_upsert_rejects_null_or_duplicate_keys(spark, table, rows):
    with pytest.raises(DataCheckError, match="null or repeated"):
        merge_and_read(spark, table, rows)
    assert to_sorted_tuples(spark.table(table)) == INITIAL_ROWS


def test_upsert_into_null_partition_preserves_existing_rows(spark, table):
    assert merge_and_read(spark, table, [(7, "also undated", None)]) == [
        *INITIAL_ROWS,
        (7, "also undated", None),
    ]


def test_upsert_recovers_from_interrupted_partition_swap(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "events.parquet" / "year=2020")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "_publish", delete_partition_and_fail)
        merge_and_read(spark, table, UPDATE_ROWS)
    assert merge_and_read(spark, table, UPDATE_ROWS) == MERGED_ROWS
    assert not list(tmp_path.glob("events.parquet/_refreshes/*/pending"))


@pytest.fixture
def load(spark, tmp_path, tmp_path_factory):
    def load_trips(file_month, *pickup_dates):
        source_path = (
            tmp_path_factory.mktemp("delivery") / f"trips_{file_month}.parquet"
        )
        write_table(
            source_path, "taxi_trips", [trip(f"{day} 08:00:00") for day in pickup_dates]
        )
        totals_df = files.trip_incremental_load(spark, str(source_path), str(tmp_path))
        return to_sorted_tuples(totals_df.drop("revenue"))

    return load_trips


def test_late_arriving_rows_are_added_without_rewriting_existing_files(load, tmp_path):
    load("2024-01", "2024-01-05", "2024-01-05", "2024-01-06")
    january_mtimes = get_data_file_mtimes(tmp_path)
    expected = [
        ("2024-01", "2024-01", 2),
        ("2024-01", "2024-02", 1),
        ("2024-02", "2024-02", 1),
    ]
    assert load("2024-02", "2024-01-05", "2024-02-01") == expected
    assert load("2024-02", "2024-01-05", "2024-02-01") == expected
    assert january_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_reloading_corrected_file_removes_its_stale_rows_from_other_months(load):
    load("2024-02", "2024-01-05", "2024-02-01")
    assert load("2024-02", "2024-02-01", "2024-02-05") == [("2024-02", "2024-02", 2)]
    assert load("2024-02") == []


def test_rerun_completes_interrupted_load(load, tmp_path):
    expected = load("2024-02", "2024-01-05", "2024-02-01")
    shutil.rmtree(tmp_path / "pickup_month=2024-01" / "file_month=2024-02")
    shutil.copytree(
        tmp_path / "pickup_month=2024-02", tmp_path / ".spark-staging-stopped"
    )
    assert load("2024-02", "2024-01-05", "2024-02-01") == expected


def test_incremental_load_scans_only_source_file_and_shuffles_once(load, monkeypatch):
    plans = []
    monkeypatch.setattr(
        files, "replace_deliveries", lambda df, *_: plans.append(get_physical_plan(df))
    )
    load("2024-02", "2024-01-05", "2024-02-01")
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (1, 1)
    ]


def test_wildcard_in_delivery_name_does_not_match_other_partitions(spark, tmp_path):
    for row in [(1, "a", "first"), (2, "a", "*"), (3, "b", "*")]:
        df = spark.createDataFrame([row], "n int, key string, delivery string")
        replace_deliveries(df, str(tmp_path), ["key", "delivery"], row[-1:])
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (1, "a", "first"),
        (3, "b", "*"),
    ]
