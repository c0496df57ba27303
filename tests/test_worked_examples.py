"""Run jobs on small synthetic datasets and compare the output with hand-calculated results."""

from datetime import date

import pytest

from tests.comparing import to_sorted_tuples
from tests.tables import make_payload, make_polls, trip, write_tables
from tiermill.jobs import JOBS

HOUR = 3600
ZONES = [
    {"locationid": 1, "borough": "North", "zone_name": "Park"},
    {"locationid": 2, "borough": "South", "zone_name": "Dock"},
    {"locationid": 3, "borough": "North", "zone_name": "Hill"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows, optionally selecting columns."""

    def run_job(job_name, *columns, **tables):
        result_df = JOBS[job_name](spark, write_tables(tmp_path, **tables))
        return to_sorted_tuples(result_df.select(*columns) if columns else result_df)

    return run_job


def make_records(field_names, *rows):
    return [dict(zip(field_names.split(), row, strict=True)) for row in rows]


def make_station_polls(*readings):
    fields = "station_id last_reported num_bikes_available num_docks_available"
    return make_polls(
        *(make_payload([record]) for record in make_records(fields, *readings))
    )


def test_turnover_counts_changes_across_multi_hour_gaps(run):
    feed = make_station_polls(
        ("a", 0, 10, 0),
        ("a", 600, 7, 3),
        ("a", 600, 7, 3),
        ("a", 600 + 5 * HOUR, 1, 9),
        ("a", 600 + 6 * HOUR, 5, 5),
        ("b", 0, 4, 4),
    )
    assert run("station_turnover", station_status_feed=feed) == [
        ("a", 4, 600 + 6 * HOUR, 3 + 6, 4, 1),
        ("b", 1, 0, 0, 0, 0),
    ]


def test_hourly_profile_deduplicates_repeated_reports(run):
    feed = make_station_polls(
        *[("a", 60, 0, 9)] * 3, ("a", 24 * HOUR, 9, 0), ("a", HOUR, 4, None)
    )
    assert run("station_hourly_profile", station_status_feed=feed) == [
        ("a", 0, 2, 4.5, 50, 50),
        ("a", 1, 1, 4, 0, None),
    ]


def test_payloads_are_parsed_only_if_fully_valid_json(run):
    # The trailing content and duplicate keys are synthetic defects added for this test.
    valid_payload = make_payload([{"station_id": "x", "num_bikes_available": 9}])
    types_key = '"num_bikes_available_types"'
    duplicate_key_station = (
        f'{{"station_id":"a",{types_key}:{{"mechanical":1,"mechanical":1}}}}'
    )
    valid_station = (
        f'{{"station_id":"b","num_bikes_available":2,{types_key}:[{{"ebike":2}}]}}'
    )
    wrong_type_station = '{"station_id":"c","num_bikes_available":"n/a"}'
    feed = make_polls(
        valid_payload + '],"x":[1',
        valid_payload + '],"closed":true} junk',
        f'{{"data":{{"stations":[{duplicate_key_station},{valid_station}]}}}}',
        f'{{"ttl":1,"ttl":1,"data":{{"stations":[{wrong_type_station},{valid_station}]}}}}',
    )
    columns = ("poll_id", "station_id", "num_bikes_available")
    assert run("station_status_flatten", *columns, station_status_feed=feed) == [
        (3, "a", None),
        (3, "b", 2),
        (4, "b", 2),
        (4, "c", None),
    ]
    assert run("station_bike_types", "station_id", "mechanical", "ebike") == [
        ("a", 1, None),
        *[("b", None, 2)] * 2,
        ("c", None, None),
    ]


def test_delivery_audit(run):
    january = [trip(), trip(), trip(None), trip("2030-01-01 00:00:00")]
    february = [trip(file_month="2024-02")] * 2
    february += [trip("2024-02-01 00:00:00", file_month="2024-02")]
    assert run("trip_delivery_audit", taxi_trips=january + february) == [
        ("2024-01", 4, 1, 0, 1, 1, 0),
        ("2024-02", 3, 0, 2, 0, 1, 1),
    ]


def test_payment_type_summary(run):
    card_trips = [trip(tip_amount=tip) for tip in (0.0, 1.0, 1.0, 2.02)]
    other_trips = [
        trip(payment_type=2, tip_amount=0.0, total_amount=7.5),
        trip(total_amount=-10.0),
    ]
    assert run("payment_type_summary", taxi_trips=card_trips + other_trips) == [
        (1, 4, 40, 1.01, 75, 80),
        (2, 1, 7.5, 0, 0, 20),
    ]


def test_refunds_match_charges_on_trip_and_amount(run):
    refunds = [trip(total_amount=-10.0, file_month="2024-02")] * 2
    refunds += [trip(total_amount=-4.5), trip(total_amount=-10.0, dolocationid=3)]
    assert run("refund_reconciliation", taxi_trips=[trip(), *refunds]) == [
        ("2024-01", 3, 24.5, 2, 14.5)
    ]


def test_borough_flows(run):
    routes = [(1, 2), (3, 2), (3, 2), (1, 3), (9, 1)]
    trips = [
        trip(pulocationid=pickup, dolocationid=dropoff) for pickup, dropoff in routes
    ]
    assert run("borough_flows", taxi_trips=trips, taxi_zones=ZONES) == [
        (None, "North", 1, 10, 100),
        ("North", "North", 1, 10, 25),
        ("North", "South", 3, 30, 75),
    ]


def test_year_over_year_compares_only_same_month_of_prior_year(run):
    def make_trip_with_fee(month, **overrides):
        return trip(
            f"{month}-05 08:00:00",
            file_month=month,
            cbd_congestion_fee=0.75,
            **overrides,
        )

    trips = [
        trip(),
        trip(pulocationid=3),
        *[make_trip_with_fee("2025-01")] * 3,
        make_trip_with_fee("2025-02"),
    ]
    assert run("borough_year_over_year", taxi_trips=trips, taxi_zones=ZONES) == [
        ("North", date(2024, 1, 1), 2, 20, None, None, None),
        ("North", date(2025, 1, 1), 3, 30, 2.25, 2, 50),
        ("North", date(2025, 2, 1), 1, 10, 0.75, None, None),
    ]


def test_department_market_deduplicates_sales_and_handles_outlier_prices(run):
    lines = make_records(
        "id_mutation date_mutation code_departement valeur_fonciere",
        *[("block", "2021-03-01", "01", "900000.50")] * 3,
        ("flat", "2021-12-31", "01", "100000"),
        ("unreadable", "2021-12-31", "01", "185000,00"),
        ("absurd", "2022-01-01", "01", "1" + "0" * 19),
    )
    assert run("department_market_by_year", property_lines=lines) == [
        ("01", 2021, 2, 4, 1_000_000.50),
        ("01", 2022, 1, 1, 1e19),
    ]


def test_zone_revenue_includes_outlier_totals(run):
    trips = [trip(total_amount=1e17), trip(total_amount=32.0), trip(pulocationid=2)]
    actual = run(
        "zone_revenue_top10", "place", "revenue", taxi_trips=trips, taxi_zones=ZONES
    )
    assert actual == [(1, pytest.approx(1e17 + 32, rel=1e-15)), (2, 10)]


def test_grid_cells_are_keyed_by_southwest_corner(run):
    locations = [
        (1, "47,30", "-1,10"),
        (2, " 47.25", "-1,25"),
        (3, "0", "0"),
        (4, "-", "2"),
    ]
    accidents = make_records("num_acc lat lon", *locations)
    persons = make_records(
        "num_acc id_usager grav", (1, 10, 2), (1, 10, 2), (2, 20, 1), (3, 30, 4)
    )
    assert run("accident_grid_map", accidents=accidents, accident_persons=persons) == [
        (None, None, 2, 1, 0),
        (47.25, -1.25, 2, 2, 1),
    ]


def test_votes_by_release_year_and_by_catalogue_movie(run):
    movies = make_records(
        "movieid title", (1, "A (1999)"), (2, "(2001) B (1999) "), (3, "C"), (4, "D")
    )
    ratings = make_records(
        "userid movieid rating",
        *[(1, 1, 4.0)] * 2,
        (1, 1, 3.0),
        (2, 2, 0.5),
        (2, 3, 5.0),
        (2, 4, 9.0),
        (2, 99, 5.0),
    )
    assert run("release_year_ratings", movies=movies, movie_ratings=ratings) == [
        (None, 1, 1, 5),
        (1999, 3, 2, 2.5),
    ]
    assert run(
        "movie_catalogue_votes", "movieid", "votes", "user_count", "mean_rating"
    ) == [
        (1, 2, 1, 3.5),
        (2, 1, 1, 0.5),
        (3, 1, 1, 5),
        (4, 0, 0, None),
    ]


def test_row_number_rank_and_dense_rank_with_ties(run):
    trips = [trip(total_amount=total) for total in (70.0, 50.0, 70.0)]
    assert run("trip_ranks_in_zone", taxi_trips=trips) == [
        (1, 50, 3, 3, 2),
        (1, 70, 1, 1, 1),
        (1, 70, 2, 1, 1),
    ]


def test_running_revenue_and_gaps_are_ordered_by_pickup_time(run):
    trips = [
        trip(f"2024-01-10 12:{minute}:00", total_amount=total)
        for minute, total in (("30", 0.3), ("00", 0.2), ("00", 0.1))
    ]
    revenue = run("zone_running_revenue", "seq_no", "running_revenue", taxi_trips=trips)
    assert revenue == [(1, 0.1), (2, 0.3), (3, 0.6)]
    assert run("zone_next_pickup_gap", "seq_no", "gap_seconds") == [
        (1, 0),
        (2, 1800),
        (3, None),
    ]


def test_fares_on_iqr_bounds_are_not_flagged(run):
    """Q1 and Q3 are 4 and 6 dollars per kilometre, so the outlier bounds are 1 and 9."""
    prices = [0.99, 1, 4, 4, 4, 5, 6, 6, 6, 6, 9, 9.01]
    trips = [
        trip(trip_distance=100.0, fare_amount=round(160.934 * price, 2))
        for price in prices
    ]
    assert run("fare_anomalies", "fare_per_km", "direction", taxi_trips=trips) == [
        (0.99, "low"),
        (9.01, "high"),
    ]


def test_tip_ranking_requires_at_least_1000_trips_per_zone(run):
    trips = [trip(tip_amount=9.0)] * 999 + [trip(pulocationid=2, tip_amount=1.0)] * 1000
    actual = run(
        "best_tipping_zones",
        "zone_name",
        "mean_tip",
        taxi_trips=trips,
        taxi_zones=ZONES,
    )
    assert actual == [("Dock", 1)]
