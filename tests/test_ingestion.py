"""Tests for jobs that ingest published files, using small files with synthetic data and errors."""

import csv
import gzip
import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_tuples
from tests.tables import make_payload, trip, write_table
from tiermill.plans.accidents.layers import accident_layers_end_to_end
from tiermill.plans.layers import LayerWriter
from tiermill.plans.property_sales import ingest
from tiermill.plans.property_sales.data import FIELD_TYPES
from tiermill.plans.published.importing import (
    mapped_files_import,
    published_files_import,
)
from tiermill.plans.ratings.layers import rating_layers_end_to_end
from tiermill.plans.taxi.files import trip_file_intake, trip_monthly_files_merge
from tiermill.plans.taxi.layers import trip_layers_end_to_end
from tiermill.plans.taxi.zones import zone_revenue_top10
from tiermill.sources.tables import read_table

ACCIDENT_FILES = {
    "accidents": [
        "num_acc;jour;mois;an;hrmn;lum;dep;com;agglo;atm;collision;adr;lat;lon",
        *['1;29;2;2020;705;1;1;01004;2;1;3;" Allée ""A""; 2"; 47,25;-'] * 2,
        "2;29;2;2021;24:00;1;2a;;2;1;3;;0;1.5",
        "3;1;1;2021;00:00;1;01;;2;-1;3;;;",
    ],
    "accident_places": [
        "num_acc;catr;voie;nbv;larrout;surf;vma",
        "1;3;D4;2;;1;80",
        "9;3;;;;1;80",
    ],
    "accident_vehicles": [
        "num_acc;id_vehicule;num_veh;catv;choc;motor",
        "2;20;A01;7;1;1",
    ],
    "accident_persons": [
        "num_acc;id_usager;id_vehicule;num_veh;catu;grav;sexe;an_nais",
        *["1;100;10;A01;1;2;1;1980"] * 2,
        "2;200;20;A01;1;1;1;1980",
        "3;300;;;3;;1;",
    ],
}


def write_lines(path, sales, header=tuple(FIELD_TYPES)):
    fields = [
        "valeur_fonciere",
        "surface_reelle_bati",
        "code_departement",
        "date_mutation",
    ]
    with gzip.open(path, "wt", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        for sale_id, values in enumerate(sales):
            sale = dict(zip(fields, values), id_mutation=sale_id, type_local="Maison")
            writer.writerow(sale)
    return str(path)


def list_subdirs(path):
    return sorted(child.name for child in path.glob("[!.]*") if child.is_dir())


def assert_one_file_per_dir(results_dir, expected_dirs):
    assert {
        name: len(list(results_dir.glob(f"{name}/part-*")))
        for name in list_subdirs(results_dir)
    } == (dict.fromkeys(expected_dirs, 1))


@pytest.fixture
def sales_csv(tmp_path):
    sales = [
        ("5000", "10", "01", "2021-01-05"),
        ("5005", "10", "01", "2021-01-05"),
        ("10000", "10", "2A", "2021-02-30"),
        ("10000.0", "010", "2A", "30/02/2021"),
        ("500000", "10", "01", "2022-03-01"),
        ("18000", "9", "", "2021-03-01"),
        ("185000,00", "50", "01", "2021-01-05"),
    ]
    return write_lines(tmp_path / "sales.csv.gz", sales)


@pytest.fixture
def accident_files(tmp_path):
    for name, lines in ACCIDENT_FILES.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    return tmp_path


@pytest.fixture
def trip_files(tmp_path):
    refund = trip(fare_amount=-8.0, total_amount=-10.0)
    trips_by_month = {
        "2024-01": [trip(), trip(), trip(seconds=10_800), refund],
        "2025-01": [
            trip("2025-01-02 03:00:00", pulocationid=9, cbd_congestion_fee=0.75)
        ],
    }
    for month, rows in trips_by_month.items():
        path = tmp_path / f"trips_{month}.parquet"
        write_table(path, "taxi_trips", rows)
        columns_to_drop = (
            ["file_month"] if month >= "2025" else ["file_month", "cbd_congestion_fee"]
        )
        table = pq.read_table(path).drop_columns(columns_to_drop)
        pq.write_table(table.rename_columns({"pulocationid": "PULocationID"}), path)
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone\n1,North,Park\n")
    return tmp_path


def test_sales_are_partitioned_by_department(spark, sales_csv, tmp_path, reported):
    for _ in range(2):
        sales_df = ingest.property_ingest_by_department(
            spark, sales_csv, str(tmp_path / "table")
        )
        assert to_sorted_tuples(sales_df.select("code_departement", "prix_m2")) == [
            ("01", 501),
            ("2A", 1000),
        ]
    assert list_subdirs(tmp_path / "table") == [
        "code_departement=01",
        "code_departement=2A",
    ]
    assert "7 lines before cleaning, 2 sales after" in reported.messages


def test_ingest_by_month_cleans_sales_and_logs_counts(
    spark, sales_csv, tmp_path, reported
):
    sales_df = ingest.property_ingest_by_month(
        spark, sales_csv, str(tmp_path / "table")
    )
    assert to_sorted_tuples(sales_df.select("mois", "prix_m2")) == [
        (None, 1000),
        (3, 2000),
        (3, 50_000),
    ]
    steps = ["raw: 7", "without_nulls: 6", "without_repeats: 5", "without_outliers: 3"]
    assert {f"{step} rows" for step in steps} <= set(reported.messages)
    assert "Maison: 3 sales at a mean of 17667 euros per m²" in reported.messages


@pytest.mark.parametrize(
    "job", [ingest.property_ingest_by_department, ingest.property_ingest_by_month]
)
def test_header_mismatch_leaves_target_table_unchanged(spark, sales_csv, tmp_path, job):
    target = str(tmp_path / "table")
    row_count = job(spark, sales_csv, target).count()
    reordered_csv = write_lines(
        tmp_path / "moved.csv.gz", [("5005", "10")], header=sorted(FIELD_TYPES)
    )
    with pytest.raises(Exception, match="CSV header"):
        job(spark, reordered_csv, target)
    assert spark.read.parquet(target).count() == row_count


def test_corrupt_lines_are_quarantined_unchanged(spark, tmp_path):
    def make_line(sale_id, **fields):
        return ",".join(
            {
                **dict.fromkeys(FIELD_TYPES, ""),
                "id_mutation": sale_id,
                **fields,
            }.values()
        )

    corrupt_lines = [
        make_line("#2", latitude='"'),
        "3,2021-01-05,1",
        make_line("4") + ",",
        make_line("5", nombre_lots="T3", longitude="1,5".join('""')),
    ]
    valid_line = make_line(
        "1", date_mutation="2021-01-05", adresse_nom_voie='" Le ""Clos"", é"'
    )
    source = tmp_path / "lines.csv"
    target = tmp_path / "target"
    source.write_text(
        "\r\n".join([",".join(FIELD_TYPES), valid_line, *corrupt_lines, valid_line])
    )
    expected = [
        ("#2", "malformed", None, None, None, None),
        *[("1", "loaded", None, date(2021, 1, 5), None, ' Le "Clos", é')] * 2,
        ("3", "malformed", None, None, None, None),
        ("4", "malformed", None, None, None, None),
        ("5", "unreadable", "nombre_lots", None, None, None),
    ]
    assert (
        to_sorted_tuples(
            ingest.property_csv_quarantine(spark, str(source), str(target))
        )
        == expected
    )

    (tmp_path / "other.csv").write_text(
        ",".join(sorted(FIELD_TYPES)) + f"\n{valid_line}"
    )
    with pytest.raises(Exception, match="CSV header"):
        ingest.property_csv_quarantine(spark, f"{tmp_path}/*.csv", str(target))
    quarantine_df = spark.read.parquet(f"{target}/quarantine").select("line", "file")
    assert to_sorted_tuples(quarantine_df) == [
        (line, f"file:{source}") for line in corrupt_lines
    ]
    assert spark.read.parquet(f"{target}/loaded").columns == list(FIELD_TYPES)


def test_mapped_import_resolves_columns_by_name_per_file(spark, tmp_path):
    (tmp_path / "films_1.csv").write_text('Film,title,genres,year\n1,"É,\n2",A,1999\n')
    (tmp_path / "films_2.csv").write_text('genres,title,film\n"",B,2\n')
    (tmp_path / "texts.jsonl").write_text('{"id": 7, "body": ""}\n')
    document_mapping = {"doc_id": "id", "text": "body"}
    sources = {
        "movies": {"path": f"{tmp_path}/films_*.csv", "columns": {"movieid": "film"}},
        "documents": {"path": f"{tmp_path}/texts.jsonl", "columns": document_mapping},
    }
    assert to_sorted_tuples(
        mapped_files_import(spark, sources, f"{tmp_path}/tables")
    ) == [
        ("documents", "doc_id", 1, 1, 7),
        *[("documents", name, 1, 0, None) for name in ("lang", "n_chars", "source")],
        ("documents", "text", 1, 1, 0),
        ("movies", "genres", 2, 1, 1),
        ("movies", "movieid", 2, 2, 3),
        ("movies", "title", 2, 2, 6),
    ]
    (tmp_path / "films_3.csv").write_text("title,genres\nC,D\n")
    with pytest.raises(Exception, match="films_3.csv lacks the column film"):
        mapped_files_import(spark, sources, f"{tmp_path}/tables")
    movies = read_table(spark, f"{tmp_path}/tables", "movies")
    assert to_sorted_tuples(movies) == [(1, "É,\n2", "A"), (2, "B", None)]


def test_trip_intake_handles_schema_drift_and_rejects_lossy_casts(spark, trip_files):
    def write_drifted_file(month, passenger_count):
        columns = pq.read_table(trip_files / "trips_2025-01.parquet").to_pydict()
        drifted = {
            "PULocationID": pa.array([7], pa.int32()),
            "passenger_count": [passenger_count],
        }
        pq.write_table(
            pa.table(columns | drifted), trip_files / f"trips_{month}.parquet"
        )

    def run_intake(pattern):
        raw_df = trip_file_intake(spark, f"{trip_files}/{pattern}", f"{trip_files}/raw")
        return to_sorted_tuples(
            raw_df.select("file_month", "pulocationid", "passenger_count")
        )

    write_drifted_file("2025-02", 2.0)
    expected = [*[("2024-01", 1, 1)] * 4, ("2025-01", 9, 1), ("2025-02", 7, 2)]
    assert run_intake("trips_*") == expected
    existing_files = list(trip_files.glob("raw/file_month=2025-0?/part-*"))
    write_drifted_file("2025-02", 2.5)
    with pytest.raises(Exception, match="passenger_count cannot hold the value 2.5"):
        run_intake("trips_*")
    assert run_intake("trips_2024-01.parquet") == expected
    assert all(file.exists() for file in existing_files)


def test_accident_layers(spark, accident_files, reported):
    root = accident_files / "layers"
    assert to_sorted_tuples(
        accident_layers_end_to_end(spark, str(accident_files), str(root))
    ) == [
        ("department", "01", None, 2, 1),
        ("layer", "accident_persons", None, 2, None),
        ("layer", "accident_places", None, 1, None),
        ("layer", "accidents", None, 2, None),
        ("weather", "-1", None, 1, None),
        ("weather", "1", 2, 1, None),
        ("year", "2020", None, 1, None),
        ("year", "2021", None, 1, None),
    ]
    assert list_subdirs(root / "clean" / "accident_persons") == ["an=2020", "an=2021"]
    assert_one_file_per_dir(
        root / "results", ["department", "layer", "weather", "year"]
    )
    assert "accidents: 4 raw rows, 2 kept, 2 discarded" in reported.messages


def test_rating_layers(spark, tmp_path):
    valid_ratings = [f"{user},1,{3 + user % 2},1577836800" for user in range(20)]
    edge_cases = ["0,1,3,1577836800", "0,9,5,1577836799", "1,1,9,1577836800", "2,1,4,"]
    ratings_csv = tmp_path / "ratings.csv"
    movies_csv = tmp_path / "movies.csv"
    root = tmp_path / "layers"
    ratings_csv.write_text(
        "\n".join(["userid,movieid,rating,rated_at", *valid_ratings, *edge_cases])
    )
    movies_csv.write_text('movieid,title,genres\n1,"One, Two",Drama|Drama|\n')
    assert to_sorted_tuples(
        rating_layers_end_to_end(spark, str(ratings_csv), str(movies_csv), str(root))
    ) == [
        ("genre", "Drama", None, None, 20, 3.5),
        ("genre_top", "Drama", 1, 1, 20, 3.5),
        ("year", "2019", None, None, 1, 5.0),
        ("year", "2020", None, None, 20, 3.5),
    ]
    assert list_subdirs(root / "clean" / "votes") == ["year=2019", "year=2020"]
    assert_one_file_per_dir(root / "results", ["genre", "genre_top", "year"])


def test_monthly_files_merge_handles_added_column(spark, trip_files):
    old = ("2024-01", 4, 20.0, 0, None)
    new = ("2025-01", 1, 10.0, 1, 0.75)
    assert to_sorted_tuples(
        trip_monthly_files_merge(spark, f"{trip_files}/trips_*.parquet")
    ) == [old, new]
    assert to_sorted_tuples(
        trip_monthly_files_merge(spark, f"{trip_files}/trips_2024-*.parquet")
    ) == [old]


def test_trip_layers_rerun_is_idempotent_after_interruption(
    spark, trip_files, monkeypatch
):
    def run():
        paths = (
            f"{trip_files}/{name}"
            for name in ("trips_*.parquet", "zones.csv", "layers")
        )
        return to_sorted_tuples(trip_layers_end_to_end(spark, *paths))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LayerWriter, "write_results", interrupt)
        run()
    expected = [
        ("borough", None, 1, 10.0, None),
        ("borough", "North", 1, 10.0, None),
        ("day", "2024-01-10", 1, 10.0, None),
        ("day", "2025-01-02", 1, 10.0, 10.0),
        ("hour", "03", 1, 10.0, None),
        ("hour", "12", 1, 10.0, None),
    ]
    assert run() == run() == expected
    clean_df = spark.read.parquet(f"{trip_files}/layers/clean/trips")
    assert to_sorted_tuples(clean_df.select("duration_minutes")) == [(10.0,), (10.0,)]
    assert_one_file_per_dir(
        trip_files / "layers" / "results", ["borough", "day", "hour"]
    )


def test_reports_run_on_imported_tables(
    spark, trip_files, accident_files, sales_csv, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    counts = published_files_import(
        spark,
        tables_dir,
        trips=f"{trip_files}/trips_*.parquet",
        zones=f"{trip_files}/zones.csv",
        property_lines=sales_csv,
    )
    assert to_sorted_tuples(counts) == [
        ("property_lines", 7),
        ("taxi_trips", 5),
        ("taxi_zones", 1),
    ]
    assert (
        published_files_import(spark, tables_dir, accidents=str(accident_files)).count()
        == 4
    )
    top_zone = zone_revenue_top10(spark, tables_dir).first()
    assert (top_zone.pulocationid, top_zone.zone_name, top_zone.revenue) == (
        1,
        "Park",
        20.0,
    )


def test_saved_responses_are_imported_as_polls_in_mtime_order(spark, tmp_path):
    for name, payload, mtime in (
        ("a", make_payload([]), 1_704_067_260),
        ("b", "{\n}", 1_704_067_200),
    ):
        (tmp_path / f"{name}.json").write_text(payload)
        os.utime(tmp_path / f"{name}.json", (mtime, mtime))
    published_files_import(
        spark, f"{tmp_path}/tables", station_status=f"{tmp_path}/*.json"
    )
    assert to_sorted_tuples(
        read_table(spark, f"{tmp_path}/tables", "station_status_feed")
    ) == [
        (1, datetime(2024, 1, 1, 0, 0), "{\n}"),
        (2, datetime(2024, 1, 1, 0, 1), make_payload([])),
    ]
