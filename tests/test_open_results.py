"""Tests for jobs with no exact SQL reference, and for file layout, ordering and logging guarantees."""

import math
import re
import shutil
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, datetime
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.comparing import run_duckdb_query, to_sorted_tuples
from tests.tables import make_payload, make_polls, trip, write_tables
from tiermill.plans.property_sales.data import read_property_lines
from tiermill.plans.property_sales.prices import property_price_by_kind
from tiermill.plans.property_sales.quality import street_names_upper_case
from tiermill.plans.ratings.exports import STORAGE_FORMATS, ratings_codec_comparison
from tiermill.plans.stations.status import station_status_flatten
from tiermill.plans.taxi import files, quality, rides, sql_reports, tips, zones
from tiermill.plans.taxi.data import read_trips
from tiermill.sources.formats import StoredCopy
from tiermill.sources.storage import stored_bytes

TRIP_TOTALS_SQL = """
    SELECT count(*), sum(total_amount::DECIMAL(18, 2))::DOUBLE, count(*) FILTER (total_amount > 100)
    FROM taxi_trips
"""


def test_trip_format_conversion_is_lossless(spark, any_dir, tmp_path):
    (totals,) = to_sorted_tuples(run_duckdb_query(any_dir, TRIP_TOTALS_SQL))
    report = to_sorted_tuples(
        files.trip_format_conversion(spark, any_dir, str(tmp_path))
    )
    assert [row[:4] for row in report] == [
        (name, *totals) for name in ("csv", "json", "parquet")
    ]
    assert all(size > 0 or not row_count for _, row_count, _, _, size in report)
    trips = read_trips(spark, any_dir)
    for text_format in ("csv", "json"):
        copy = StoredCopy(text_format, "gzip", f"{tmp_path}/{text_format}_gzip")
        assert to_sorted_tuples(copy.read(spark, trips.schema)) == to_sorted_tuples(
            trips
        )


def test_text_formats_are_compressed_by_default(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, taxi_trips=[trip(total_amount=n / 4) for n in range(1000)]
    )
    compressed = to_sorted_tuples(files.trip_format_conversion(spark, data_dir))
    uncompressed = to_sorted_tuples(
        files.trip_format_conversion(spark, data_dir, text_codec="none")
    )
    assert [row[:4] for row in compressed] == [row[:4] for row in uncompressed]
    assert all(
        row[4] * 4 < baseline[4] for row, baseline in zip(compressed[:2], uncompressed)
    )


def test_every_codec_preserves_source_aggregates(spark, any_dir):
    sql = "SELECT count(*), count(DISTINCT movieid), sum(rating) FROM movie_ratings"
    (totals,) = to_sorted_tuples(run_duckdb_query(any_dir, sql))
    report = to_sorted_tuples(ratings_codec_comparison(spark, any_dir))
    assert [row[:5] for row in report] == sorted(
        (*fmt, *totals) for fmt in STORAGE_FORMATS
    )
    assert all(size >= 0 and seconds > 0 for *_, size, seconds in report)


def test_rebalancing_and_compaction_preserve_all_trips(spark, any_dir, tmp_path):
    ((row_count, revenue, _),) = to_sorted_tuples(
        run_duckdb_query(any_dir, TRIP_TOTALS_SQL)
    )
    report = files.trip_files_rebalance_compact(spark, any_dir, str(tmp_path))
    compacted, rebalanced = to_sorted_tuples(report)
    assert compacted[:4] == ("compacted", 2 if row_count else 0, row_count, revenue)
    assert rebalanced[:4] == ("rebalanced", 8 if row_count else 0, row_count, revenue)
    assert row_count / 8 <= rebalanced[4] <= 1.25 * row_count / 8
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/compacted")
    ) == to_sorted_tuples(read_trips(spark, any_dir))


def test_compacted_files_are_balanced_when_split_size_is_below_file_size(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, taxi_trips=[trip(total_amount=n / 4) for n in range(4000)]
    )
    files.trip_files_rebalance_compact(spark, data_dir, f"{tmp_path}/copies")
    split_bytes = str(stored_bytes(spark, f"{tmp_path}/copies/rebalanced") // 12)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    report = files.trip_files_rebalance_compact(session, data_dir)
    actual = to_sorted_tuples(
        report.select("layout", "file_count", "largest_file_rows")
    )
    assert actual == [("compacted", 2, 2000), ("rebalanced", 8, 500)]
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == split_bytes


def test_rebalanced_files_are_sorted_by_pickup_and_zstd_compressed(spark, tmp_path):
    pickups = [datetime(2024, 1, 1 + n * 11 % 28, n % 24) for n in range(200)]
    data_dir = write_tables(
        tmp_path, taxi_trips=[trip(tpep_pickup_datetime=t) for t in pickups]
    )
    files.trip_files_rebalance_compact(spark, data_dir, f"{tmp_path}/copies")
    part_files = [
        pq.ParquetFile(path) for path in tmp_path.glob("copies/rebalanced/part-*")
    ]
    assert [
        file.metadata.row_group(0).column(0).compression for file in part_files
    ] == ["ZSTD"] * 8
    for file in part_files:
        times = file.read()["tpep_pickup_datetime"].to_pylist()
        assert times == sorted(times)


def test_export_is_globally_sorted_across_files(spark, awkward_dir, tmp_path):
    row_count = files.trips_sorted_export(spark, awkward_dir, str(tmp_path)).count()
    parts = [
        pq.read_table(path)["sort_position"] for path in sorted(tmp_path.glob("part-*"))
    ]
    assert len(parts) > 1
    assert [position for part in parts for position in part.to_pylist()] == list(
        range(1, row_count + 1)
    )


def test_write_mode_check_does_not_overwrite_existing_data(
    spark, awkward_dir, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path), mode="overwrite")
    with pytest.raises(FileExistsError):
        files.trip_write_modes(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_sample_contains_about_20_percent_of_each_group(spark, any_dir):
    trips = to_sorted_tuples(read_trips(spark, any_dir))
    sample = to_sorted_tuples(quality.trip_sample(spark, any_dir))
    assert sample == to_sorted_tuples(quality.trip_sample(spark, any_dir))
    assert Counter(sample) <= Counter(trips)
    whole_table = slice(0)
    by_zone = slice(4, 5)
    by_month = slice(11, 12)
    by_all_columns = slice(None)
    for key_slice in (whole_table, by_zone, by_month, by_all_columns):
        sample_counts = Counter(row[key_slice] for row in sample)
        for key, row_count in Counter(row[key_slice] for row in trips).items():
            assert (
                abs(sample_counts[key] - 0.2 * row_count)
                <= 2 * math.sqrt(row_count) + 2
            )


def reference_home_prices(rows):
    """Return sorted prices per m² by property type, computed row by row with exact fractions."""

    def try_parse(text, pattern, convert):
        with suppress(ValueError):
            return (
                convert(text) if re.fullmatch(pattern, text or "", re.ASCII) else None
            )

    numeric_columns = (
        "valeur_fonciere",
        "surface_reelle_bati",
        "longitude",
        "latitude",
    )
    distinct_sales = {
        (
            row["type_local"],
            *(
                try_parse(row[name], r"[+-]?\d+(\.\d+)?", Fraction)
                for name in numeric_columns
            ),
            *(
                row[name] or None
                for name in ("code_postal", "nom_commune", "code_departement")
            ),
            try_parse(row["date_mutation"], r"\d{4}-\d\d-\d\d", date.fromisoformat),
            try_parse(row["nombre_pieces_principales"], r"[+-]?0*\d{1,9}", int),
        )
        for row in rows
    }
    prices = defaultdict(list)
    for property_type, price, area, *_ in distinct_sales:
        if property_type in ("Appartement", "Maison") and price and area and area > 9:
            if (
                500
                < (price_per_m2 := math.floor(price / area + Fraction(1, 2)))
                < 50_000
            ):
                prices[property_type].append(price_per_m2)
    return {property_type: sorted(values) for property_type, values in prices.items()}


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    write_tables(
        tmp_path, taxi_trips=[trip(pulocationid=n, tip_amount=n) for n in range(50)]
    )
    for batch in range(20):
        (partition_dir := tmp_path / f"data/taxi_trips.parquet/batch={batch}").mkdir(
            parents=True
        )
        shutil.copy(tmp_path / "taxi_trips.parquet", partition_dir / "data.parquet")
    sample = to_sorted_tuples(
        quality.trip_sample(spark, f"{tmp_path}/data").select("pulocationid", "batch")
    )
    assert (
        140 < len(sample) < 260
        and max(Counter(zone for zone, _ in sample).values()) < 14
    )
    assert (
        len(set(map(str, tips.tip_training_split(spark, f"{tmp_path}/data").collect())))
        > 90
    )

    copied_dir = shutil.copytree(tmp_path / "data", tmp_path / "other place")
    assert (
        to_sorted_tuples(
            quality.trip_sample(spark, str(copied_dir)).select("pulocationid", "batch")
        )
        == sample
    )


def test_file_counts_are_derived_from_target_file_size(spark, sample_dir):
    megabytes = stored_bytes(spark, f"{sample_dir}/taxi_trips.parquet") / 1e6
    target_sizes = {
        "rebalanced_megabytes": megabytes / 4.5,
        "compacted_megabytes": 10 * megabytes,
    }
    report = files.trip_files_rebalance_compact(spark, sample_dir, **target_sizes)
    assert to_sorted_tuples(report.select("layout", "file_count")) == [
        ("compacted", 1),
        ("rebalanced", 5),
    ]


def test_approximate_median_is_an_observed_price_within_rank_tolerance(spark, any_dir):
    prices = reference_home_prices(
        pq.read_table(f"{any_dir}/property_lines.parquet").to_pylist()
    )
    report = property_price_by_kind(spark, any_dir).collect()
    assert {row.type_local for row in report} == set(prices)
    for property_type, count, mean, median in report:
        assert (count, mean) == (
            len(prices[property_type]),
            math.floor(sum(prices[property_type]) / count + 0.5),
        )
        ranks = [
            rank
            for rank, price in enumerate(prices[property_type], start=1)
            if price == median
        ]
        assert any(abs(rank - count / 2) <= 0.001 * count + 1 for rank in ranks)


def test_all_upper_case_implementations_match_python(spark, any_dir):
    streets = to_sorted_tuples(
        read_property_lines(spark, any_dir).select("id_mutation", "adresse_nom_voie")
    )
    expected = [
        (sale_id, name, *[name and name.upper()] * 3) for sale_id, name in streets
    ]
    assert to_sorted_tuples(street_names_upper_case(spark, any_dir)) == expected


def test_zone_names_do_not_depend_on_lookup_size(spark, awkward_dir):
    shuffle_join_df = zones.trips_with_zone_names(
        spark, awkward_dir, lookup_size="large"
    )
    assert to_sorted_tuples(shuffle_join_df) == to_sorted_tuples(
        zones.trips_with_zone_names(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (rides.passenger_histogram, "passenger_count", False),
        (sql_reports.sql_zone_fares, "trips", True),
        (sql_reports.sql_named_zone_totals, "revenue", True),
        (zones.zone_revenue_top10, "place", False),
        (zones.top_routes, "place", False),
    ],
)
def test_reports_are_sorted(spark, sample_dir, job, column, descending):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_unreadable_documents_are_counted_but_empty_lists_are_not(
    spark, tmp_path, reported
):
    # The malformed responses are synthetic.
    feed = make_polls(
        make_payload([{}]),
        make_payload([]),
        make_payload([{}])[:-1],
        "<html>down</html>",
        None,
    )
    flattened_df = station_status_flatten(
        spark, write_tables(tmp_path, station_status_feed=feed)
    )
    assert flattened_df.count() == 1
    assert "3 documents were unreadable" in reported.messages


def test_overview_logs_schema_and_preview(spark, sample_dir, reported):
    quality.valid_trip_overview(spark, sample_dir)
    assert "tpep_pickup_datetime timestamp_ntz" in reported.text
    assert sum(message.startswith("preview") for message in reported.messages) == 5
