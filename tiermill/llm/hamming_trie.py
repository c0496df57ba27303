"""Hamming distance self-join of 64-bit fingerprints using binary tries, within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Node pairs are traversed depth first in batches of at most this size to bound memory usage.
_PAIRS_PER_STEP = 1 << 16


class Tries(NamedTuple):
    """Path-compressed tries. Leaves are stored first, in fingerprint order.

    All leaves under a node match its ``bits`` outside the ``open_bits`` suffix mask.
    """

    bits: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray


def build_tries(fingerprints: np.ndarray, is_group_start: np.ndarray) -> Tries:
    """Build one trie per group. Fingerprints must be distinct and sorted within each group.

    Each adjacent pair defines an internal node at its highest differing bit. Nodes are built
    bottom-up from the lowest bit, each merging the runs of leaves on either side of its split.
    """
    n_leaves = len(fingerprints)
    splits = np.flatnonzero(~is_group_start[1:])
    suffix_masks = fingerprints[splits] ^ fingerprints[splits + 1]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    children = np.zeros((2, n_leaves + len(splits)), np.intp)
    run_roots, run_ends, run_starts = (np.arange(n_leaves) for _ in range(3))
    for mask in np.unique(suffix_masks):
        split_indices = np.flatnonzero(suffix_masks == mask)
        left_leaves = splits[split_indices]
        nodes = n_leaves + split_indices
        first = run_starts[left_leaves]
        last = run_ends[left_leaves + 1]
        children[:, nodes] = run_roots[first], run_roots[left_leaves + 1]
        run_roots[first], run_ends[first], run_starts[last] = nodes, last, first
    return Tries(
        np.concatenate([fingerprints, fingerprints[splits]]),
        np.concatenate([np.zeros(n_leaves, np.uint64), suffix_masks]),
        children,
    )


def find_close_pairs(tries: Tries, max_distance: int) -> Iterator[np.ndarray]:
    """Yield all leaf pairs in the same trie within ``max_distance`` bits, as (2, n) arrays.

    Traversal starts from the two children of every internal node. A pair is pruned if the Hamming
    distance between its prefixes already exceeds the limit; otherwise its higher node is expanded.
    """
    stack = [tries.children[:, tries.open_bits != 0]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        bits = tries.bits[pairs]
        suffix_masks = tries.open_bits[pairs]
        pair_masks = suffix_masks[0] | suffix_masks[1]
        within_distance = (
            np.bitwise_count((bits[0] ^ bits[1]) & ~pair_masks) <= max_distance
        )
        yield pairs[:, within_distance & (pair_masks == 0)]
        should_expand = within_distance & (pair_masks != 0)
        if should_expand.any():
            higher, other = np.where(
                suffix_masks[0] >= suffix_masks[1], pairs, pairs[::-1]
            )[:, should_expand]
            stack.append(
                np.stack([tries.children[:, higher].ravel(), np.tile(other, 2)])
            )


def find_cluster_roots(
    fingerprints: np.ndarray, is_group_start: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its group.

    Close pairs are merged into a union-find forest as they are found, and are never stored.
    """
    parents = np.arange(len(fingerprints))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            grandparents := parents[parents[nodes]], parents[nodes]
        ):
            parents[nodes] = grandparents
        return grandparents

    for pairs in find_close_pairs(
        build_tries(fingerprints, is_group_start), max_distance
    ):
        while pairs.size:
            pairs = find_roots(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
    return find_roots(np.arange(len(parents)))
