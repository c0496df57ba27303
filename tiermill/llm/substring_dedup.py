"""Exact substring deduplication using a sharded suffix array.

Spark partitions the suffixes so that those that may share a prefix land in the same shard
(:mod:`tiermill.llm.suffix_shards`). Each shard is sorted with the difference-cover algorithm, and
adjacent suffixes are compared byte by byte (:mod:`tiermill.llm.suffix_array`). A shard that is too
large for one task is split into sub-shards (the ``lane`` column), whose distinct prefixes are then
matched in one more shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.batches import (
    offsets,
    concat_ranges,
    run_start_indices,
    rebatch_by_group,
)
from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, join_document_results
from tiermill.llm.positions import span, total_length
from tiermill.llm.suffix_array import (
    MAX_SYMBOLS,
    shares_prefix_with_previous,
    build_suffix_array,
)
from tiermill.llm.suffix_shards import shard_candidate_spans

# Sub-shards are hash-partitioned, so leave headroom for one to far exceed the target size.
MAX_SHARD_BYTES = MAX_SYMBOLS // 3

_SHARD_KEYS = ["home", "lane"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Small shards are sorted together in batches of about this many bytes.
_MIN_SORT_BATCH_BYTES = 1 << 17


def dedup_substrings(
    docs: DataFrame, length: int = 400, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicated substring of ``length`` bytes.

    All occurrences are removed, including the first, overlapping ones and those within a single
    document. Substrings never cross document boundaries, and duplicates are detected on the input
    only, not again after removal. A duplicate row counts as another occurrence of its text,
    regardless of its id.

    Adds ``n_bytes``, ``removed_spans`` (byte offsets, end exclusive), ``n_removed`` and ``kept``
    (the remaining bytes). ``text`` is replaced by those bytes, with U+FFFD where a removal split a
    character. A null text is treated as empty and stays null, and long texts are never truncated.
    Other columns are preserved unless an added column has the same name. An empty input returns an
    empty result.
    """
    if not 1 <= length <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(f"need 1 <= length <= shard_bytes <= {MAX_SHARD_BYTES}")
    data = F.coalesce("text", F.lit("")).cast("binary")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "n_bytes": F.length(data).cast("long"),
            "removed_spans": spans,
            "n_removed": total_length(spans),
            "kept": F.udf(_remove_spans, "binary", useArrow=True)(data, spans),
        }

    deduped_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string"))
    )
    with scratch.shuffles_released(docs.sparkSession):
        duplicate_spans = _find_duplicate_spans(docs, length, shard_bytes)
    return join_document_results(
        docs, duplicate_spans, build_output_columns
    ).withColumn("text", deduped_text)


def _find_duplicate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return one row per document containing duplicates, with their merged byte ``spans``."""
    candidates = shard_candidate_spans(docs, length, shard_bytes)
    candidates = scratch.materialize(
        candidates.withColumn("piece", F.unhex(F.md5("data"))), "pieces"
    )
    subshard = F.pmod(F.xxhash64("piece"), F.col("lanes")).alias("lane")
    comparisons = scratch.materialize(
        candidates.groupBy("home", subshard, "lanes", "piece", "data")
        .agg(F.count("*").alias("copies"))
        .repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS)
        .mapInArrow(
            lambda batches: _sort_shards(batches, length),
            "piece binary, start long, end long, repeated boolean, prefix binary",
        ),
        "compared",
    )
    local_matches = comparisons.where(F.col("prefix").isNull())
    cross_subshard_matches = (
        comparisons.where(F.col("prefix").isNotNull())
        .withColumn("lanes", F.count("*").over(Window.partitionBy("prefix")))
        .where((F.col("lanes") > 1) & ~F.col("repeated"))
        .drop("lanes")
    )
    document_span = span(
        F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
    )
    return (
        candidates.join(local_matches.union(cross_subshard_matches), "piece")
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(F.collect_set(document_span).alias("spans"))
        .withColumn("spans", F.udf(_merge_spans, _SPANS_SCHEMA, useArrow=True)("spans"))
    )


def _sort_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for candidates in rebatch_by_group(batches, _SHARD_KEYS):
        shard_starts = run_start_indices(
            *(candidates[key].to_numpy() for key in _SHARD_KEYS)
        )
        byte_offsets = offsets(pc.binary_length(candidates["data"]).to_numpy())[
            shard_starts
        ]
        batch_starts = shard_starts[
            run_start_indices(byte_offsets // _MIN_SORT_BATCH_BYTES)
        ]
        for start, end in pairwise([*batch_starts, len(candidates)]):
            yield from _compare_suffixes(candidates[start:end], length)


def _compare_suffixes(candidates: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a batch of complete shards.

    For sub-shards, also yield each distinct ``prefix`` once, as a 128-bit hash.
    """
    texts = candidates["data"].to_pylist()
    concatenated = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64)
    data = np.frombuffer(concatenated, np.uint8)
    bounds = offsets(sizes)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)

    has_full_prefix = np.zeros(len(data), bool)
    has_full_prefix[concat_ranges(bounds[:-1], sizes - length + 1)] = True
    suffixes = build_suffix_array(data.astype(np.int32) + 1)
    suffixes = suffixes[has_full_prefix[suffixes]]
    matches_previous = shares_prefix_with_previous(data, suffixes, length)
    is_duplicate = has_full_prefix & np.repeat(
        candidates["copies"].to_numpy() > 1, sizes
    )
    is_duplicate[suffixes[matches_previous]] = is_duplicate[
        suffixes[:-1][matches_previous[1:]]
    ] = True

    def build_batch(
        positions: np.ndarray, run_lengths: np.ndarray | int, prefixes: list
    ) -> pa.RecordBatch:
        starts = positions - bounds[row_indices[positions]]
        return pa.record_batch(
            {
                "piece": candidates["piece"]
                .combine_chunks()
                .take(row_indices[positions]),
                "start": starts,
                "end": starts + run_lengths + length - 1,
                "repeated": is_duplicate[positions],
                "prefix": pa.array(prefixes, pa.binary()),
            }
        )

    starts = np.flatnonzero(is_duplicate)
    runs = run_start_indices(starts - np.arange(len(starts)), row_indices[starts])
    yield build_batch(
        starts[runs], np.diff(runs, append=len(starts)), [None] * len(runs)
    )

    distinct_starts = suffixes[~matches_previous]
    distinct_starts = np.sort(
        distinct_starts[
            candidates["lanes"].to_numpy()[row_indices[distinct_starts]] > 1
        ]
    )
    hashes = [
        xxhash.xxh3_128_digest(concatenated[pos : pos + length])
        for pos in distinct_starts.tolist()
    ]
    yield build_batch(distinct_starts, 1, hashes)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for interval in spans for bound in interval), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
