"""Test that jobs that assign row numbers complete with hundreds of shuffle partitions."""

import os

from tests.comparing import to_sorted_tuples
from tiermill.plans.published.importing import published_files_import
from tiermill.plans.ratings.recommendations import rating_holdout_predictions
from tiermill.plans.stations import feeds
from tiermill.sources.tables import read_table


def test_imported_polls_are_numbered_by_modification_time(wide_spark, tmp_path):
    source_dir = tmp_path / "saved"
    target_dir = str(tmp_path / "tables")
    source_dir.mkdir()
    for mtime, name in enumerate("cab", 1):
        (source_dir / name).write_text(name)
        os.utime(source_dir / name, (mtime, mtime))
    published_files_import(wide_spark, target_dir, station_status=str(source_dir))
    polls_df = read_table(wide_spark, target_dir, "station_status_feed")
    assert to_sorted_tuples(polls_df.select("poll_id", "payload")) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_poll_numbering_scans_materialized_file_list_instead_of_source_dir(
    wide_spark, tmp_path, monkeypatch
):
    original_scan_groups = feeds.scan_groups
    scanned_files = []

    def scan_groups_spy(files_df, *args, **scans):
        scanned_files.extend(files_df.inputFiles())
        return original_scan_groups(files_df, *args, **scans)

    monkeypatch.setattr(feeds, "scan_groups", scan_groups_spy)
    for i in range(1, 301):
        (tmp_path / f"{i:03}").write_text(str(i))
        os.utime(tmp_path / f"{i:03}", (i // 2, i // 2))
    polls_df = feeds.read_poll_files(wide_spark, str(tmp_path))
    assert to_sorted_tuples(polls_df.select("poll_id", "payload")) == [
        (i, str(i)) for i in range(1, 301)
    ]
    assert 0 < len(scanned_files) <= wide_spark.sparkContext.defaultParallelism


def test_latest_of_five_ratings_per_user_is_held_out(wide_spark, tmp_path):
    ratings_df = wide_spark.range(50).selectExpr(
        "id div 5 AS userid",
        "id % 5 AS movieid",
        "3D AS rating",
        "(id + id div 5) % 5 AS rated_at",
    )
    ratings_df.write.parquet(f"{tmp_path}/movie_ratings.parquet")
    holdout_df = rating_holdout_predictions(wide_spark, str(tmp_path)).select(
        "userid", "movieid"
    )
    assert to_sorted_tuples(holdout_df) == [
        (user_id, (4 - user_id) % 5) for user_id in range(10)
    ]
