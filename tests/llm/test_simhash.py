import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill.llm import simhash
from tiermill.llm.components import connected_components
from tiermill.llm.hamming_trie import build_tries, find_close_pairs
from tiermill.llm.jobs import near_duplicates
from tiermill.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, max_distance=4):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        brute_force_close_pairs(fingerprints) + list(zip(fingerprints, fingerprints))
    )
    docs_with_ids = sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    )
    min_id_by_root = {roots[fp]: doc_id for doc_id, fp in reversed(docs_with_ids)}
    return Counter(
        (row[0], fp, min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def generate_clustered_fingerprints(seed, n_clusters, cluster_size, bits=range(64)):
    rng = random.Random(seed)
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
            for _ in range(cluster_size)
        }
    )


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_trie_join_finds_each_close_pair_once_per_group(max_distance):
    groups = [
        generate_clustered_fingerprints(1, 8, 60),
        [5],
        generate_clustered_fingerprints(1, 3, 40),
        [0, 1, 2**64 - 1],
    ]
    fingerprints = np.array([fp for group in groups for fp in group], np.uint64)
    is_group_start = np.array([i == 0 for group in groups for i in range(len(group))])
    pair_indices = np.hstack(
        list(find_close_pairs(build_tries(fingerprints, is_group_start), max_distance))
    )
    expected = [
        pair
        for group in groups
        for pair in brute_force_close_pairs(group, max_distance)
    ]
    assert sorted(zip(*np.sort(fingerprints[pair_indices], axis=0).tolist())) == sorted(
        expected
    )


def test_splitting_oversized_subtrees_preserves_components(spark):
    unsigned = generate_clustered_fingerprints(
        2, 2, 50, bits=range(55, 64)
    ) + generate_clustered_fingerprints(3, 5, 10)
    fingerprints = np.array(unsigned, np.uint64).view(np.int64)
    edges = find_similarity_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2, 6
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        brute_force_close_pairs(fingerprints.tolist(), 2)
    )


def test_additional_exact_match_blocks_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_MAX_MEAN_SUBTREE", 0)
    fingerprints = np.array(generate_clustered_fingerprints(4, 30, 8), np.uint64).view(
        np.int64
    )
    edges = find_similarity_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4, 999
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        brute_force_close_pairs(fingerprints.tolist())
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (900, 901),
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "other long, node long")
    )
    assert count_row_occurrences(components_df) == Counter(
        reference_connected_components(edges).items()
    )


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    text = generate_text(1, 2000)
    rows = [(n, f"{text} {generate_text(n, n)}") for n in range(5, 25)] + [
        (3, text.replace(" ", "\t\n"))
    ]
    rows += [
        (None, "alone"),
        (30, "Two Words"),
        (31, "two  words "),
        *make_edge_case_rows(),
    ]
    grouped_rows = group_near_duplicates(create_corpus_df(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    )
    assert actual == brute_force_duplicate_groups(rows)
    assert len({fp for _, fp, component_id in actual if component_id == 3}) > 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (None, "a  b"),
        (None, "alone"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, [*rows, (1, "another text")])
    )
    expected = [(1, "A B"), (None, "alone"), (4, None), (1, "another text")]
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(deduplicated_df)


def test_fingerprint_bit_is_zero_on_tie(spark):
    common_bits = F.xxhash64(F.lit("a b c é")).bitwiseAND(F.xxhash64(F.lit("b c é e")))
    assert (
        spark.range(1).select(fingerprint(F.lit("A b c é e")) == common_bits).first()[0]
    )


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
    assert count_row_occurrences(near_duplicates(spark, sample_dir)) == expected_hex
