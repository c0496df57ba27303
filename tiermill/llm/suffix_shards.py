"""Partition the suffixes of a corpus so that those with equal prefixes land in the same shard.

A suffix's window is its first ``length`` bytes. The window's minimizer selects a long substring of
it, the anchor, and the suffix is assigned to the shard of the first document (in hash order) that
contains this anchor. Consecutive suffixes usually share a shard, so they are shuffled as one span
of text. A suffix whose anchor is unique in the corpus cannot match any other and is filtered out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.batches import iter_chunk_slices, run_start_indices
from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, document_key
from tiermill.llm.positions import let, positions_below
from tiermill.operators.joins import join_lookup

# Long texts are split into sections of this many suffixes, which bounds the length of a span.
_SECTION_SIZE = 1 << 16
_CHUNK_BYTES = 4 << 20
# Fibonacci hashing: an odd multiplier near 2**64 / golden ratio spreads values over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def shard_candidate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the text spans whose suffixes may share a ``length``-byte prefix with another suffix.

    Each row has the ``document``, the ``offset`` within it, the span's bytes (``data``), its shard
    id (``home``) and the number of sub-shards (``lanes``) needed to split that shard into about
    ``shard_bytes`` each.
    """
    spans = scratch.materialize(_find_span_bounds(docs, length), "stretches")
    subshard_counts = spans.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("lanes")
    )
    sharded_spans = scratch.materialize(
        join_lookup(spans, subshard_counts, ["home"], "inner", "large"), "routed"
    )

    def split_sections(data: Column) -> Column:
        starts = positions_below(F.length(data) - length + 1, _SECTION_SIZE)
        return F.transform(
            starts, lambda pos: F.substring(data, pos + 1, _SECTION_SIZE + length - 1)
        )

    sections = docs.select(document_key(), "text").select(
        DOCUMENT_KEY_COLUMN,
        F.posexplode(let(F.col("text").cast("binary"), split_sections)).alias(
            "section", "data"
        ),
    )
    data = F.substring("data", F.col("offset") % _SECTION_SIZE + 1, F.col("size"))
    return sections.join(sharded_spans, [DOCUMENT_KEY_COLUMN, "section"]).select(
        DOCUMENT_KEY_COLUMN, "offset", data.alias("data"), "home", "lanes"
    )


def _find_span_bounds(docs: DataFrame, length: int) -> DataFrame:
    """Assign each duplicated anchor to a shard, and merge adjacent runs in the same shard."""
    anchor_runs = scratch.materialize(_build_anchor_runs(docs, length), "anchors")
    anchor_runs = anchor_runs.withColumn(
        "section", F.floor(F.col("start") / _SECTION_SIZE).cast("int")
    )
    shard_id = F.shiftright(F.xxhash64(DOCUMENT_KEY_COLUMN), 1) + F.col("section")
    anchor_shards = (
        anchor_runs.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"), F.min(shard_id).alias("home"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    section_window = Window.partitionBy(DOCUMENT_KEY_COLUMN, "section").orderBy("start")
    extends_previous = F.lag(F.array("end", "home")).over(section_window) == F.array(
        "start", "home"
    )
    return (
        anchor_runs.join(scratch.materialize(anchor_shards, "homes"), "anchor")
        .select(DOCUMENT_KEY_COLUMN, "section", "start", "end", "home")
        .distinct()
        .withColumn(
            "new_offset", F.when(extends_previous, None).otherwise(F.col("start"))
        )
        .withColumn("offset", F.max("new_offset").over(section_window))
        .groupBy(DOCUMENT_KEY_COLUMN, "section", "offset", "home")
        .agg((F.max("end") - F.col("offset") + length - 1).alias("size"))
    )


def _build_anchor_runs(docs: DataFrame, length: int) -> DataFrame:
    """Return one row per run of suffixes sharing an ``anchor``.

    ``copies`` is the number of anchor occurrences that the run uses.
    """
    texts = docs.where(F.octet_length("text") >= length).select(
        document_key(), F.col("text").cast("binary").alias("data")
    )

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["data"], _CHUNK_BYTES):
                runs = [
                    _find_runs_in_text(data, length)
                    for data in batch["data"][chunk].to_pylist()
                ]
                row_indices = np.repeat(
                    np.arange(len(runs)), [doc_runs.shape[1] for doc_runs in runs]
                )
                columns = [
                    batch[DOCUMENT_KEY_COLUMN][chunk].take(row_indices),
                    *np.hstack(runs),
                ]
                yield pa.record_batch(
                    columns, [DOCUMENT_KEY_COLUMN, "anchor", "start", "end", "copies"]
                )

    key_type = texts.schema[DOCUMENT_KEY_COLUMN].dataType.simpleString()
    schema = f"{DOCUMENT_KEY_COLUMN} {key_type}, anchor long, start long, end long, copies long"
    return texts.mapInArrow(extract_runs, schema)


def _find_runs_in_text(data: bytes, length: int) -> np.ndarray:
    """Return a four-row array with each run's anchor hash, start, end and occurrence count."""
    num_candidates = max(1, length // 4)
    anchor_bytes = length - num_candidates + 1
    section_runs = []
    for offset in range(0, len(data) - length + 1, _SECTION_SIZE):
        section = data[offset : offset + _SECTION_SIZE + length - 1]
        minimizers = _find_minimizer_positions(section, num_candidates, anchor_bytes)
        starts = run_start_indices(minimizers)
        anchors = [
            section[pos : pos + anchor_bytes] for pos in minimizers[starts].tolist()
        ]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, anchors)), np.int64)
        # Periodic text repeats the same anchor consecutively; collapse those into a single run.
        bounds = np.append(run_start_indices(hashes), len(hashes))
        positions = offset + np.append(starts, len(minimizers))[bounds]
        section_runs.append(
            [hashes[bounds[:-1]], positions[:-1], positions[1:], np.diff(bounds)]
        )
    return np.hstack(section_runs)


def _find_minimizer_positions(
    data: bytes, num_candidates: int, anchor_bytes: int
) -> np.ndarray:
    """Return the lowest-hash position among the first ``num_candidates`` of each window."""
    count = len(data) - anchor_bytes + 1
    kgrams = np.ndarray(count, "<u8", data + bytes(7), strides=(1,))
    hashes = (kgrams << 8 * max(0, 8 - anchor_bytes)) * _HASH_MULTIPLIER
    minima = (hashes & ~_POSITION_MASK) | np.arange(count, dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & _POSITION_MASK
