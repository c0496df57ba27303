"""Tests for the CLI and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import to_sorted_tuples
from tiermill import cli, scratch
from tiermill.jobs import JOBS
from tiermill.sources.storage import glob_paths


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cli_writes_result_without_overwriting_existing_data(
    spark, run, sample_dir, tmp_path
):
    args = [
        "top_routes",
        "--data-dir",
        sample_dir,
        "--top",
        3,
        "--output",
        tmp_path / "out",
    ]
    assert run(*args) == 0
    expected_df = JOBS["top_routes"](spark, sample_dir, top=3)
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == to_sorted_tuples(
        expected_df
    )
    assert run(*args) == 1


def test_cli_prints_result(run, sample_dir, capsys):
    assert run("passenger_histogram", "--data-dir", sample_dir) == 0
    assert "passenger_count" in capsys.readouterr().out


def test_failed_job_returns_nonzero_exit_code(run, tmp_path):
    missing_path = tmp_path / "missing"
    assert (
        run(
            "accident_layers_end_to_end",
            "--source",
            missing_path,
            "--target",
            tmp_path / "out",
        )
        == 1
    )


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["published_files_import", "--target", "t", "--columns", '{"text": "body"}']
    )
    assert (args.columns, args.trips) == ({"text": "body"}, None)
    assert (
        parse_args(["trip_sample", "--data-dir", "d", "--fraction", "0.5"]).fraction
        == 0.5
    )
    for invalid_command in (
        "trip_sample",
        "borough_trip_totals --data-dir d --lookup-size medium",
    ):
        with pytest.raises(SystemExit):
            parse_args(invalid_command.split())


def test_materialized_files_stay_under_scratch_root_until_released(spark):
    with scratch.released(spark):
        (file_path,) = scratch.materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
        assert scratch.get_scratch_root(spark).removeprefix("file:") in file_path
        assert glob_paths(spark, file_path)
    assert not glob_paths(spark, file_path)
    assert glob_paths(spark, scratch.get_scratch_root(spark))


def test_scratch_root_falls_back_to_local_dir_only_in_local_mode():
    assert Path(
        scratch.get_scratch_root(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_session_without_checkpoint_dir("yarn"))
