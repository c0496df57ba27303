"""Exact top-k BM25 search over a sharded inverted index.

Each shard is searched with block-max WAND (:mod:`tiermill.llm.block_max_wand`). All shards use
corpus-wide document frequencies and mean document length, so merging their top-k results is
equivalent to exhaustive scoring.

A term is a lowercased alphanumeric token, stored as its 64-bit hash.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.batches import (
    WORD_PATTERN,
    iter_chunk_slices,
    map_chunks,
    offsets,
    to_valid_utf8,
    run_start_indices,
)
from tiermill.llm.block_max_wand import SCORE_UNIT, Segment, TopDocuments
from tiermill.operators.joins import join_lookup
from tiermill.operators.layout import union_all

# Bytes of text per segment. This limit also keeps segment-local document ids within 16 bits.
_SEGMENT_BYTES = 20 << 20
# Approximate number of segments and query terms held by each task.
_SEGMENTS_PER_SHARD = 5
_TERMS_PER_BLOCK = 2_000_000
# Parquet would otherwise buffer 100 segments in memory on both write and read.
_SEGMENT_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<long>, "
    "docs binary, counts binary"
)


class SearchIndex(NamedTuple):
    """Materialized posting list ``segments`` and corpus-wide statistics."""

    segments: DataFrame
    n_segments: int
    n_docs: int
    mean_length: float


def build_index(docs: DataFrame) -> SearchIndex:
    """Index the full ``text`` of every row with a non-null ``doc_id``, without a shuffle.

    Null and empty texts are zero-length documents, and duplicate rows are indexed separately.
    Other columns are ignored. Empty input produces an index that matches nothing.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    segments = texts.mapInArrow(_build_segments, _SEGMENT_SCHEMA).withColumns(
        {
            "origin": F.spark_partition_id(),
            "number": F.monotonically_increasing_id() % (1 << 32),
        }
    )
    segments = scratch.materialize(segments, "index", _SEGMENT_PARQUET_OPTIONS)
    word_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    aggregates = F.count("*"), F.sum(F.size("lengths")), F.sum(word_count)
    partition_stats = segments.groupBy("origin").agg(*aggregates).collect()
    totals = np.zeros(
        (max((row.origin for row in partition_stats), default=0) + 1, 3), np.int64
    )
    for partition_id, *stats in partition_stats:
        totals[partition_id] = stats
    # Number segments consecutively across partitions to distribute them evenly over shards.
    partition_offset = F.lit(offsets(totals[:, 0]))[F.col("origin")]
    segments = segments.withColumn("number", partition_offset + F.col("number")).drop(
        "origin"
    )
    n_segments, n_docs, n_words = totals.sum(axis=0).tolist()
    return SearchIndex(
        segments, n_segments, n_docs, n_words / n_docs if n_docs else 0.0
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an integer ``query_id`` and a ``text``. Each distinct query term counts once,
    with IDF weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Rows with the same id form one query,
    and rows with a null id are ignored. Only documents that match a query term are returned, so a
    null or empty query returns no rows. Ties are broken by ``doc_id``.

    Queries are split into blocks and each block runs against every shard, so no table is broadcast.
    Blocks run sequentially, so executor disks hold one copy of the index regardless of block count.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    with scratch.shuffles_released(queries.sparkSession):
        weighted_queries = scratch.materialize(
            _weight_query_terms(index, queries), "queries"
        )
        n_terms = weighted_queries.agg(F.sum(F.size("terms"))).first()[0] or 1
        n_blocks = math.ceil(n_terms / _TERMS_PER_BLOCK)
        block_id = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        blocks = (weighted_queries.where(block_id == i) for i in range(n_blocks))
        return union_all(
            scratch.materialize(_search_block(index, block, k, k1, b), "best")
            for block in blocks
        )


def _search_block(
    index: SearchIndex, block: DataFrame, k: int, k1: float, b: float
) -> DataFrame:
    """Run a block of queries against every shard, one task per shard, and merge the results."""
    parallelism = block.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        index.n_segments // _SEGMENTS_PER_SHARD + 1, min(index.n_segments, parallelism)
    )
    mean_length = index.mean_length

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        return (
            df.withColumn("shard", shard)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )

    def search_shard(segments: pa.Table, queries: pa.Table) -> pa.Table:
        opened = (
            _open(row, mean_length, k1, b)
            for row in segments.to_batches(max_chunksize=1)
        )
        return _search_shard(opened, queries, k)

    segment_shard = (F.col("number") % n_shards).cast("int")
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (
        group_by_shard(index.segments.where(F.size("terms") > 0), segment_shard)
        .cogroup(group_by_shard(block, all_shards))
        .applyInArrow(search_shard, "query_id long, doc_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "doc_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _count_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter(WORD_PATTERN.findall(text.lower()))
    terms = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, map(str.encode, counts))), np.int64
    )
    return terms, np.fromiter(counts.values(), np.uint32, len(counts))


def _build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _SEGMENT_BYTES):
            yield _build_segment(batch[rows])


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment, ordering documents by descending length to keep each block homogeneous."""
    parsed = [_count_terms(text.as_py()) for text in batch["text"]]
    lengths = np.array([counts.sum() for _, counts in parsed], np.int64)
    doc_order = np.argsort(-lengths, kind="stable")
    terms, counts = zip(*(parsed[row] for row in doc_order))
    docs = np.repeat(
        np.arange(len(terms), dtype=np.uint16), [len(hashes) for hashes in terms]
    )
    terms = np.concatenate(terms)
    term_order = np.argsort(terms, kind="stable")
    starts = run_start_indices(terms[term_order])
    return pa.record_batch(
        {
            "doc_ids": [batch["doc_id"].to_numpy()[doc_order]],
            "lengths": [lengths[doc_order]],
            "terms": [terms[term_order[starts]]],
            "list_sizes": [np.diff(starts, append=len(terms))],
            "docs": [docs[term_order].tobytes()],
            "counts": [np.concatenate(counts)[term_order].tobytes()],
        }
    )


def _weight_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query's sorted ``terms`` with IDF weights, dropping terms not in the corpus."""

    def extract_terms(texts: list[str]) -> pa.Array:
        return pa.array([_count_terms(text)[0] for text in texts], pa.list_(pa.int64()))

    query_terms = scratch.materialize(
        queries.where(F.col("query_id").isNotNull()).select(
            F.col("query_id").cast("long"),
            map_chunks("text", extract_terms, "array<long>").alias("own"),
        ),
        "terms",
    ).select("query_id", F.explode("own").alias("term"))
    doc_freq = F.sum("list_sizes")
    weights = (
        index.segments.select(F.inline(F.arrays_zip("terms", "list_sizes")))
        .groupBy(F.col("terms").alias("term"))
        .agg(
            F.log1p((index.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
        )
    )
    return (
        join_lookup(query_terms, weights, ["term"], "inner", "large")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_set(F.struct("term", "weight"))).alias("terms"))
    )


def _open(row: pa.RecordBatch, mean_length: float, k1: float, b: float) -> Segment:
    """Load a stored segment for search, converting term frequencies to BM25 impact scores."""
    doc_ids, lengths, terms, list_sizes = (
        row[name][0].values.to_numpy()
        for name in ("doc_ids", "lengths", "terms", "list_sizes")
    )
    docs = np.frombuffer(row["docs"][0].as_buffer(), np.uint16)
    term_freqs = np.frombuffer(row["counts"][0].as_buffer(), np.uint32)
    saturation = k1 * (1 - b + b * lengths / mean_length)
    impacts = term_freqs / (term_freqs + saturation[docs]) * (k1 + 1)
    return Segment(doc_ids, terms, list_sizes, docs, impacts)


def _search_shard(segments: Iterable[Segment], block: pa.Table, k: int) -> pa.Table:
    """Search segments sequentially, carrying each query's score threshold across segments."""
    query_terms = block["terms"].combine_chunks()
    terms, weights = (field.to_numpy() for field in query_terms.flatten().flatten())
    query_indices = query_terms.value_parent_indices().to_numpy()
    top_k = TopDocuments(k, len(query_terms))
    for segment in segments:
        segment.search(terms, weights / SCORE_UNIT, top_k, query_indices)
        # Free this segment before the next one is opened.
        del segment
    query_ids = block["query_id"].take(top_k.queries)
    scores = top_k.scores * SCORE_UNIT
    return pa.table({"query_id": query_ids, "doc_id": top_k.doc_ids, "score": scores})
