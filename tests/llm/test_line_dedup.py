import random
from collections import Counter

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    read_sample_rows,
)
from tiermill.llm.jobs import repeated_lines
from tiermill.llm.line_dedup import dedup_lines


def reference_dedup_lines(rows, window_size=3):
    """Deduplicate line windows sequentially in document ID order and count the result rows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            window_lines = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window_lines in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def count_result_rows(result):
    return count_row_occurrences(result, "doc_id", "text", "n_lines", "n_removed_lines")


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "top\n  a\r\n\nb\t\nc\n\nend"),
    ]
    rows_by_id = {
        row.doc_id: row for row in dedup_lines(create_corpus_df(spark, rows)).collect()
    }
    assert [rows_by_id[n].text for n in (1, 2, 3, 4)] == [
        rows[1][1],
        "x\ny",
        rows[2][1],
        "top\n\nend",
    ]
    assert rows_by_id[2].removed_spans == [(1, 5), (6, 9)]


@pytest.mark.parametrize("window", [1, 3])
def test_random_and_edge_case_rows_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", " b", "c", "d", "e", "f", ""]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(80)]
    rows += [*make_edge_case_rows(), rows[0], rows[70]]
    result = dedup_lines(create_corpus_df(spark, rows), window)
    assert count_result_rows(result) == reference_dedup_lines(rows, window)
    assert_extra_columns_preserved(result, "removed_spans")


def test_window_is_kept_once_across_texts_with_same_id(spark):
    result = dedup_lines(
        create_corpus_df(spark, [(1, "a\nb\nc\nleft"), (1, "a\nb\nc\nright")])
    )
    assert count_row_occurrences(result, "n_removed_lines") == {(0,): 1, (3,): 1}


def test_job_matches_reference_and_uses_no_python_udfs(spark, sample_dir):
    result = repeated_lines(spark, sample_dir)
    assert count_result_rows(result) == reference_dedup_lines(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert "Python" not in get_physical_plan(result)
