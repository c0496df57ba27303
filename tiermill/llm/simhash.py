"""Group near-duplicate documents with a binary trie self-join on SimHash fingerprints.

The 64 bits are split into ``max_distance + 2`` blocks, so fingerprints within Hamming distance
``max_distance`` match exactly on at least two blocks. Each pair of blocks gets a trie that branches
on those bits first and requires an exact match on them, making its subtrees independent. Spark
distributes the subtrees, and tasks traverse their node pairs (:mod:`tiermill.llm.hamming_trie`).
Oversized node pairs are split in Spark, a few bits per step, until each part fits in a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions import ColumnOrName
from tiermill.llm.batches import (
    run_start_mask,
    map_chunks,
    small_batches,
    rebatch_by_group,
)
from tiermill.llm.components import connected_components
from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, document_key
from tiermill.llm.hamming_trie import find_cluster_roots
from tiermill.operators.joins import join_lookup
from tiermill.operators.layout import union_all

_BITS = 64
_SEED = 42
# Require another exact-match block while the mean subtree size exceeds this many fingerprints.
_MAX_MEAN_SUBTREE = 1000
_EXACT_MATCH_BLOCKS = (2, 3, 4)
_BITS_PER_STEP = 2
_VOTES_PER_STEP = (1 << 16) - 1
# Node pair key: the mask of compared bits, the mask of differing bits, and the lower node's path.
_NODE_PAIR_KEYS = ["settled", "errors", "path"]


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes, so ties give 0. A text with fewer than ``shingle_words``
    words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def hash_texts(texts: list[str]) -> pa.Array:
        return pa.array(
            [_simhash(doc_text, shingle_words) for doc_text in texts], pa.int64()
        )

    return map_chunks(text, hash_texts, "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_task_rows: int = 200_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``document`` (its key), ``fingerprint``, ``component_id`` (the group's
    smallest id) and ``representative`` for every row; other columns are ignored. The representative
    is the document with that id, with ties broken by lowest text hash. Null ids sort last, so
    ``component_id`` is null only if every member's id is null. Null and empty texts are grouped
    like any other, and duplicate rows get the same result. Texts are hashed in full regardless of
    length. Empty input returns an empty result.
    """
    hashed = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    with small_batches(docs.sparkSession):
        hashed = scratch.materialize(hashed, "fingerprints")
    sort_key = F.struct(
        F.col(f"{DOCUMENT_KEY_COLUMN}.doc_id").isNull().alias("nameless"),
        DOCUMENT_KEY_COLUMN,
    )
    first_docs = hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    first_docs = scratch.materialize(first_docs, "distinct")

    components = connected_components(
        find_similarity_edges(first_docs, max_distance, max_task_rows)
    )
    members = first_docs.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    first_by_root = members.groupBy("root").agg(F.min("first").alias("first"))
    first_by_node = join_lookup(
        components, first_by_root, ["root"], "inner", "large"
    ).select("node", "first")
    representatives = (
        first_docs.union(first_by_node)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return join_lookup(
        hashed, representatives, ["fingerprint"], "inner", "large"
    ).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        DOCUMENT_KEY_COLUMN,
        "fingerprint",
        F.col(f"first.{DOCUMENT_KEY_COLUMN}.doc_id").alias("component_id"),
        (F.col(f"first.{DOCUMENT_KEY_COLUMN}") == F.col(DOCUMENT_KEY_COLUMN)).alias(
            "representative"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: its representative, unchanged.

    Only documents with rows to drop are joined back, and only exact duplicates are aggregated.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    row_counts = groups.groupBy(DOCUMENT_KEY_COLUMN, "representative").count()
    duplicates = row_counts.where(~F.col("representative") | (F.col("count") > 1))
    duplicates = scratch.materialize(duplicates, "copies")
    join_condition = document_key() == duplicates[DOCUMENT_KEY_COLUMN]
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    repeated_representatives = duplicates.where("representative")
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = docs.join(
        repeated_representatives, join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Each cluster found by a task is emitted as a star graph, which preserves connectivity without
    listing all pairs. No task traverses a node pair with more than ``max_task_rows`` fingerprints.
    """
    if not 0 <= max_distance <= _BITS // 2:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS // 2}, not {max_distance}"
        )
    entries = fingerprints.select(
        "fingerprint",
        F.explode(
            _to_long_array(_iter_exact_match_masks(max_distance, fingerprints.count()))
        ).alias("settled"),
        F.lit(0).cast("long").alias("errors"),
    )

    def join_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _NODE_PAIR_KEYS):
            values = batch["fingerprint"].to_numpy()
            is_group_start = run_start_mask(
                *(batch[key].to_numpy() for key in _NODE_PAIR_KEYS)
            )
            roots = values[
                find_cluster_roots(values.view(np.uint64), is_group_start, max_distance)
            ]
            is_non_root = roots != values
            yield pa.record_batch(
                {"fingerprint": values[is_non_root], "leader": roots[is_non_root]}
            )

    return (
        union_all(_partition_node_pairs(entries, max_distance, max_task_rows))
        .repartition(*_NODE_PAIR_KEYS)
        .sortWithinPartitions(*_NODE_PAIR_KEYS, "fingerprint")
        .mapInArrow(join_tries, "fingerprint long, leader long")
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(digests, _VOTES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _to_long_array(masks: Iterable[int]) -> Column:
    """Reinterpret unsigned 64-bit masks as an array literal of signed longs."""
    return F.lit(np.array(list(masks), np.uint64).view(np.int64))


def _iter_exact_match_masks(max_distance: int, n_fingerprints: int) -> Iterator[int]:
    """Return one mask per trie, marking the bits that must match exactly.

    Billions of fingerprints use more tries with smaller subtrees, which find the same matches.
    """
    for n_exact in _EXACT_MATCH_BLOCKS:
        n_blocks = max_distance + n_exact
        if n_fingerprints <= _MAX_MEAN_SUBTREE << (_BITS * n_exact // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(first, _BITS, n_blocks))
        for first in range(n_blocks)
    ]
    return map(sum, combinations(blocks, n_exact))


def _partition_node_pairs(
    entries: DataFrame, max_distance: int, max_task_rows: int
) -> Iterator[DataFrame]:
    """Yield entries for node pairs that fit in a task, splitting oversized pairs into child pairs.

    An entry is a fingerprint under one of a pair's two nodes. The other node's path is the entry's
    path XOR ``errors``.
    """
    node_path = F.col("fingerprint").bitwiseAND(F.col("settled"))
    pair_path = F.least(node_path, node_path.bitwiseXOR(F.col("errors")))
    has_both_nodes = (F.col("errors") == 0) | (F.min(node_path) != F.max(node_path))
    for shift in range(_BITS - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        entries = entries.withColumn("path", pair_path)
        sizes = entries.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("n"), has_both_nodes.alias("alive")
        )
        oversized = sizes.where(F.col("n") > max_task_rows).drop("n")
        oversized = scratch.materialize(oversized, "oversized")
        if oversized.isEmpty():
            break
        yield entries.join(oversized, _NODE_PAIR_KEYS, "left_anti")
        parents = entries.join(oversized.where("alive"), _NODE_PAIR_KEYS, "left_semi")
        entries = scratch.materialize(
            _expand_child_pairs(parents, shift, max_distance), "descent"
        )
    yield entries.withColumn("path", pair_path)


def _expand_child_pairs(entries: DataFrame, shift: int, max_distance: int) -> DataFrame:
    """Branch on the next bits, expanding each entry into all child pairs within ``max_distance``."""
    flip_masks = _to_long_array(
        pattern << shift for pattern in range(1 << _BITS_PER_STEP)
    )
    return (
        entries.withColumn("flips", F.explode(flip_masks))
        .where(F.col("flips").bitwiseAND(F.col("settled")) == 0)
        .select(
            "fingerprint",
            F.col("settled").bitwiseOR(F.element_at(flip_masks, -1)).alias("settled"),
            F.col("errors").bitwiseOR(F.col("flips")).alias("errors"),
        )
        .where(F.bit_count("errors") <= max_distance)
        .distinct()
    )
