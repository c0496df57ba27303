"""Compare corpus jobs with their SQL equivalents on sample, edge-case and empty tables."""

from importlib.resources import files
from pathlib import Path

import pytest

from tests.comparing import assert_job_matches_sql
from tests.llm.corpora import make_edge_case_rows, generate_text, write_data_dir
from tiermill.llm.jobs import JOBS

SQL_FILES = sorted(Path(str(files("tiermill.llm"))).glob("sql/*.sql"))


@pytest.fixture(scope="module")
def corpus_dirs(spark, sample_dir, tmp_path_factory):
    # DuckDB lowercases İ without the combining dot that Unicode specifies.
    rows = [
        (doc_id, text and text.replace("İ", "I"))
        for doc_id, text in make_edge_case_rows()
    ]
    rows += [
        (100, generate_text(910, 80)),
        (100, "x"),
        (200, None),
        (-300, f"X, {generate_text(900, 12)}"),
    ]
    items = [
        (10, generate_text(910, 14)),
        (9, generate_text(910, 3)),
        (None, "x"),
        (3, None),
        (4, "..."),
    ]
    edge_case_dir = write_data_dir(spark, tmp_path_factory.mktemp("odd"), rows, items)
    return [
        sample_dir,
        edge_case_dir,
        write_data_dir(spark, tmp_path_factory.mktemp("none"), [], []),
    ]


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_sql(spark, corpus_dirs, statement):
    sql = statement.read_text(encoding="utf-8")
    assert_job_matches_sql(spark, JOBS[statement.stem], corpus_dirs, sql)
