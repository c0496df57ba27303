"""Test that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from importlib.resources import files
from pathlib import Path

import pytest

from tests.comparing import assert_job_matches_sql
from tiermill.jobs import JOBS
from tiermill.plans import get_check_sql

SQL_FILES = sorted(Path(str(files("tiermill.plans"))).glob("*/sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, all_dirs, statement):
    sql = get_check_sql(f"tiermill.plans.{statement.parents[1].name}", statement.stem)
    assert_job_matches_sql(spark, JOBS[statement.stem], all_dirs, sql)
