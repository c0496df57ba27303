from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    count_row_occurrences,
    make_edge_case_rows,
    generate_text,
    write_data_dir,
)
from tiermill import scratch
from tiermill.cli import build_parser
from tiermill.llm.jobs import JOBS
from tiermill.session import run_concurrently
from tiermill.sources.tables import read_table


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    footer = "home\nabout\ncontact"
    benchmark_text = generate_text(9, 12)
    rows = [
        (1, f"{generate_text(1, 3000)}\n{footer}"),
        (2, "12 345 -- 678"),
        (3, f"{generate_text(3, 50)}\n{footer}"),
        (4, footer),
        (5, f"{generate_text(1, 3000)} home about"),
        (6, f"{generate_text(6, 50)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])
    docs = read_table(spark, data_dir, "documents")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = scratch.materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_by_stage[name], docs = (
            count_row_occurrences(docs, "doc_id")
            - count_row_occurrences(output_df, "doc_id"),
            output_df,
        )
    assert dropped_by_stage == {
        "language_id": Counter(zip([2, None, 9001, 9002, 9003])),
        "line_dedup": Counter(zip([4, 9005])),
        "simhash_dedup": Counter(zip([5, 9004])),
        "decontamination": Counter(zip([6])),
    }
    assert (generate_text(3, 50), len(generate_text(3, 50))) in count_row_occurrences(
        docs, "text", "n_chars"
    )
    first_pieces_df = corpus_pipeline.run(spark, data_dir).where("piece = 0")
    assert count_row_occurrences(first_pieces_df, "doc_id") == count_row_occurrences(
        docs, "doc_id"
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, make_edge_case_rows(), [])
    docs = read_table(spark, data_dir, "documents")
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:]]
    line_deduped_df, simhash_deduped_df, decontaminated_df, packed_df = (
        run_concurrently(spark, lambda stage: stage(spark, docs, data_dir), stages)
    )
    counts = [
        line_deduped_df.count(),
        simhash_deduped_df.count(),
        decontaminated_df.count(),
        packed_df.where("piece = 0").count(),
    ]
    assert counts == [12, 8, 13, 13]


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [], [])
    jobs = [corpus_pipeline.run, *JOBS.values()]
    assert not any(
        run_concurrently(spark, lambda job: job(spark, data_dir).collect(), jobs)
    )


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_cli_command(name):
    assert (
        build_parser(JOBS).parse_args([name, "--data-dir", "tables"]).data_dir
        == "tables"
    )
