"""Tests for exactly-once stream processing across micro-batches, restarts and replays."""

import json
from datetime import datetime

import pytest

from tests.comparing import to_sorted_tuples
from tests.tables import make_payload, make_polls, trip, write_table, write_tables
from tiermill.operators import joins
from tiermill.plans.stations.status import stream_station_history, stream_station_status
from tiermill.plans.taxi import streams
from tiermill.streaming.runner import run_stream, read_file_stream
from tiermill.streaming.sinks import publish_changes


class StreamDirs:
    """Source directory, zone lookup file and target directory for one streaming query."""

    def __init__(self, root):
        self.root, self.files = root, 0
        self.watched = str(root / "watched")
        self.target = str(root / "target")
        self.zones = str(root / "zones.csv")
        (root / "zones.csv").write_text(
            "locationid,borough,zone_name\n1,North,Park\n2,,Dock\n"
        )

    def next_file(self, suffix):
        self.files += 1
        (self.root / "watched").mkdir(exist_ok=True)
        return self.root / "watched" / f"{self.files}.{suffix}"

    def land(self, *trips):
        write_table(self.next_file("parquet"), "taxi_trips", trips)

    def commits(self):
        return sorted((self.root / "target/checkpoint/commits").glob("[0-9]"))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        last_commit = self.commits()[-1]
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def folders(tmp_path):
    return StreamDirs(tmp_path)


def test_borough_totals_start_empty_and_survive_restarts(spark, folders):
    def run_query():
        return to_sorted_tuples(
            streams.stream_borough_revenue(
                spark, folders.watched, folders.zones, folders.target
            )
        )

    assert run_query() == []
    folders.land(trip(), trip(), trip(fare_amount=0.0), trip(fare_amount=None))
    folders.land(trip(pulocationid=2, total_amount=None))
    assert run_query() == [(None, 1, None), ("North", 2, 20.0)]
    assert len(folders.commits()) == 2

    folders.land(
        trip(pulocationid=None, total_amount=0.1),
        trip(pulocationid=9, total_amount=0.2),
    )
    expected = [(None, 3, 0.3), ("North", 2, 20.0)]
    assert run_query() == expected
    folders.forget_last_commit()
    assert run_query() == expected


def test_zone_totals_retain_zones_missing_from_later_batches(spark, folders):
    def run_query():
        return to_sorted_tuples(
            streams.stream_zone_updates(spark, folders.watched, folders.target, 1)
        )

    folders.land(trip(), trip(pulocationid=None))
    folders.land(trip(fare_amount=-1.0))
    assert run_query() == [(None, 1, 10.0), (1, 1, 10.0)]
    folders.land(trip(), trip(pulocationid=2))
    expected = [(None, 1, 10.0), (1, 2, 20.0), (2, 1, 10.0)]
    assert run_query() == expected
    folders.forget_last_commit()
    assert run_query() == expected


def test_only_updated_groups_are_emitted(spark, folders):
    trips_by_zone = read_file_stream(
        spark, folders.watched, "pulocationid bigint"
    ).groupBy("pulocationid")
    for zone_ids in ([1, 2], [2, 3]):
        folders.land(*(trip(pulocationid=zone_id) for zone_id in zone_ids))
        published_df = publish_changes(
            trips_by_zone.count(), ["pulocationid"], folders.target
        )
    assert published_df.columns == ["pulocationid", "count", "batch_id"]
    assert to_sorted_tuples(published_df) == [(1, 1, 0), (2, 2, 1), (3, 1, 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 1])
def test_enriched_rows_are_appended_exactly_once(
    spark, folders, broadcast_rows, monkeypatch
):
    def run_query():
        enriched_df = streams.stream_enrich_append(
            spark, folders.watched, folders.zones, folders.target
        )
        return to_sorted_tuples(
            enriched_df.select("pulocationid", "borough", "zone_name")
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    folders.land(trip(), trip(), trip(fare_amount=None))
    assert run_query() == run_query() == [(1, "North", "Park")] * 2
    folders.land(trip(pulocationid=9))
    run_query()
    folders.forget_last_commit()
    assert run_query() == [(1, "North", "Park"), (1, "North", "Park"), (9, None, None)]


def test_hourly_windows_finalize_once_and_watermark_ignores_invalid_timestamps(
    spark, folders
):
    def run_query():
        hourly_df = streams.stream_hourly_revenue(
            spark, folders.watched, folders.target
        )
        return [
            (f"{start:%Y-%m-%d %H}", *metrics)
            for start, *metrics in to_sorted_tuples(hourly_df)
        ]

    january_pickups = [
        "1969-12-31 19:00:00",
        "2024-01-31 20:00:00",
        "2024-01-31 20:59:59",
        None,
    ]
    january_pickups += [
        "2024-01-31 21:30:00",
        "2024-01-31 23:00:00",
        "2031-06-01 00:00:00",
    ]
    folders.land(*map(trip, january_pickups))
    closed_windows = [("1969-12-31 19", 1, 1, 10.0), ("2024-01-31 20", 1, 2, 20.0)]
    assert run_query() == closed_windows

    too_late = "2024-01-31 20:30:00"
    on_time = "2024-01-31 21:00:00"
    march_pickups = [
        too_late,
        on_time,
        "2024-03-10 02:30:00",
        "2024-03-10 03:00:00",
        "2024-03-10 05:59:59",
    ]
    folders.land(*(trip(pickup, file_month="2024-03") for pickup in march_pickups))
    folders.land(trip("2024-03-01 00:00:00", pulocationid=None, file_month="2024-03"))
    closed_windows += [("2024-01-31 21", 1, 2, 20.0), ("2024-01-31 23", 1, 1, 10.0)]
    closed_windows += [("2024-03-01 00", None, 1, 10.0), ("2024-03-10 02", 1, 1, 10.0)]
    assert run_query() == closed_windows
    folders.forget_last_commit()
    assert run_query() == closed_windows


def test_file_month_falls_back_to_file_name_and_is_required(spark, folders):
    pickups = ["2024-01-01 00:30:00", "2024-01-01 09:00:00", "2024-02-01 00:00:00"]
    rows = [trip(pickup, file_month=None) for pickup in pickups]
    write_table(folders.next_file("trips_2024-01.parquet"), "taxi_trips", rows)
    hourly_df = streams.stream_hourly_revenue(spark, folders.watched, folders.target)
    assert to_sorted_tuples(hourly_df) == [(datetime(2024, 1, 1), 1, 1, 10.0)]

    folders.land(*rows)
    with pytest.raises(Exception, match="does not name the month"):
        streams.stream_hourly_revenue(spark, folders.watched, folders.target)


def test_stale_station_report_does_not_overwrite_newer_report(spark, folders, tmp_path):
    def make_report(timestamp, num_bikes):
        return make_payload(
            [
                {
                    "station_id": "01",
                    "last_reported": timestamp,
                    "num_bikes_available": num_bikes,
                }
            ]
        )

    def ingest_payloads(*payloads, first_id):
        rows = make_polls(*payloads, first_id=first_id)
        lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
        folders.next_file("json").write_text("\n".join(lines))
        return to_sorted_tuples(
            stream_station_status(spark, folders.watched, data_dir, folders.target)
        )

    station_info = make_payload([{"station_id": "01", "name": "Gare"}])
    data_dir = write_tables(tmp_path, station_info_feed=make_polls(station_info))
    # The error page and the truncated response are synthetic.
    malformed = ["<html>down</html>", make_report(900, 9)[:-2], None]
    assert ingest_payloads(make_report(200, 5), *malformed, first_id=10) == [
        ("01", "Gare", 1, 200, 5, None)
    ]
    assert ingest_payloads(make_report(100, 1), first_id=20) == [
        ("01", "Gare", 2, 200, 5, None)
    ]
    assert ingest_payloads(make_report(200, 7), first_id=30) == [
        ("01", "Gare", 3, 200, 7, None)
    ]


def test_station_history_deduplicates_reports_across_batches_and_replays(
    spark, folders
):
    def ingest_reports(*reports):
        entries = [
            {
                "station_id": "01",
                "last_reported": timestamp,
                "num_bikes_available": num_bikes,
            }
            for timestamp, num_bikes in reports
        ]
        (poll,) = make_polls(make_payload(entries))
        folders.next_file("json").write_text(
            json.dumps(poll, default=datetime.isoformat)
        )
        history_df = stream_station_history(spark, folders.watched, folders.target)
        return [row[1:3] for row in to_sorted_tuples(history_df)]

    year_seconds = 366 * 86_400
    assert ingest_reports((100, None), (100, None), (None, 4)) == [(100, None)]
    assert ingest_reports((year_seconds, 1), (100, 2)) == [
        (100, None),
        (100, 2),
        (year_seconds, 1),
    ]
    folders.forget_last_commit()
    assert ingest_reports((100, None), (50, 3)) == [
        (50, 3),
        (100, None),
        (100, 2),
        (year_seconds, 1),
    ]


def test_follow_mode_processes_files_that_arrive_while_running(spark, folders):
    batch_sizes = []

    def process_batch(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id == 0:
            folders.land(trip(), trip())

    folders.land(trip())
    writer = read_file_stream(spark, folders.watched, "fare_amount double").writeStream
    run_stream(
        spark, writer.foreachBatch(process_batch), folders.target, follow_seconds=8
    )
    assert batch_sizes == [1, 2]
    assert not spark.streams.active
