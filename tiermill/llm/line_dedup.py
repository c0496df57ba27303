"""Deduplicate runs of lines across the corpus, keeping the first occurrence.

Uses only built-in DataFrame functions. Line windows are reduced to their first occurrence before
the shuffle and are never used as a join key, so a window shared by most documents causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, document_key, join_document_results
from tiermill.llm.positions import (
    let,
    merge_spans,
    filter_outside_spans,
    positions_below,
    span,
    total_length,
)


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each sliding window of ``window`` lines.

    Windows overlap and skip blank lines. Lines are compared after trimming spaces, tabs and
    carriage returns. Occurrences are ordered by ``doc_id`` (nulls first), then line number. If a
    duplicate overlaps the first occurrence, the shared lines are removed.

    Replaces ``text`` with the remaining lines and adds ``n_lines``, ``n_removed_lines`` and
    ``removed_spans`` (zero-based line numbers, end exclusive). No rows are dropped. Null text stays
    null and has zero lines, and text shorter than a window is unchanged. Rows with the same id and
    text count as one document and get the same result; different texts sharing an id are ordered by
    hash. Texts are processed in full regardless of length. Other columns are preserved unless their
    names collide with an added column. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    lines = F.split("text", "\n")
    occurrences = docs.select(
        document_key(),
        F.posexplode(_hash_windows(lines, window)).alias("position", "hash"),
    )
    first_occurrences = occurrences.groupBy("hash.high", "hash.low").agg(
        F.min(F.struct(DOCUMENT_KEY_COLUMN, "position")).alias("first")
    )
    first_positions_by_doc = first_occurrences.groupBy(
        f"first.{DOCUMENT_KEY_COLUMN}"
    ).agg(F.collect_list("first.position").alias("positions"))

    def compute_removed_spans(doc_result: Column) -> dict[str, Column]:
        first_positions = F.coalesce(doc_result["positions"], F.array())
        return {
            "removed_spans": merge_spans(
                _window_spans_excluding(lines, window, first_positions)
            )
        }

    removed_spans = F.col("removed_spans")
    deduped_text = F.array_join(filter_outside_spans(lines, removed_spans), "\n")
    return join_document_results(
        docs, first_positions_by_doc, compute_removed_spans
    ).withColumns(
        {
            "text": F.when(F.size(removed_spans) > 0, deduped_text).otherwise(
                F.col("text")
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "n_removed_lines": total_length(removed_spans),
        }
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _hash_windows(lines: Column, window: int) -> Column:
    """Hash each window to 128 bits, since 64-bit hashes would collide on a large corpus."""

    def hash_128(content: Column) -> Column:
        high = F.xxhash64(content)
        low = F.xxhash64(F.lit(1), content)
        return F.struct(high.alias("high"), low.alias("low"))

    def compute_hashes(non_blank_lines: Column) -> Column:
        starts = positions_below(F.array_size(non_blank_lines) - window + 1)
        return F.transform(
            starts, lambda start: hash_128(F.slice(non_blank_lines, start + 1, window))
        )

    return let(F.array_remove(F.transform(lines, _trim_line), ""), compute_hashes)


def _window_spans_excluding(
    lines: Column, window: int, excluded_positions: Column
) -> Column:
    """Return the line span of each window whose position is not in ``excluded_positions``."""

    def build_spans(line_numbers: Column) -> Column:
        starts = F.array_except(
            positions_below(F.array_size(line_numbers) - window + 1), excluded_positions
        )
        return F.transform(
            starts, lambda i: span(line_numbers[i], line_numbers[i + window - 1] + 1)
        )

    non_blank_line_numbers = F.transform(
        lines, lambda line, i: F.when(_trim_line(line) != "", i)
    )
    return let(F.array_compact(non_blank_line_numbers), build_spans)
