"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

DC3 samples the suffixes in the difference cover {1, 2} modulo 3, i.e. those at positions that are
not multiples of three. Any two suffixes can be compared using at most two symbols and the ranks of
two sample suffixes, so only the sample has to be sorted recursively.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiermill.llm.batches import run_start_mask

# Three symbols or ranks are packed into one 64-bit sort key, which limits the text length.
_RANK_BITS = 21
MAX_SYMBOLS = 3 * ((1 << _RANK_BITS) // 2 - 2)

_BYTES_PER_STEP = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be 1 to ``2**21 - 1``."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"cannot sort the suffixes of more than {MAX_SYMBOLS} symbols at once"
        )
    if size <= 1:
        return np.zeros(size, np.int32)
    text = np.pad(symbols.astype(np.int32, copy=False), (0, 4))
    sample = _sort_sample_suffixes(text, size)
    ranks = np.zeros(len(text), np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    return _merge_nonsample_suffixes(text, ranks, sample[sample < size], size)


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each sorted suffix shares its first ``length`` bytes with its predecessor.

    Every suffix must have at least ``length`` bytes. If two adjacent suffixes start with the same
    byte and are still adjacent without it, their longest common prefix (LCP) is one byte longer
    than that of the next pair. So only the last pair in each such chain is compared byte by byte.
    """
    predecessors = np.full(len(data), -1, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    starts = np.flatnonzero(predecessors >= 0)
    prev_starts = predecessors[starts]
    is_chained = np.zeros(len(starts), bool)
    is_chained[:-1] = (np.diff(starts) == 1) & (np.diff(prev_starts) == 1)
    chain_ends = np.flatnonzero(~(is_chained & (data[starts] == data[prev_starts])))
    match_ends = starts[chain_ends] + _common_prefix_lengths(
        data, starts[chain_ends], prev_starts[chain_ends], length
    )
    shares_prefix = np.zeros(len(data), bool)
    shares_prefix[starts] = starts + length <= np.repeat(
        match_ends, np.diff(chain_ends, prepend=-1)
    )
    return shares_prefix[suffixes]


def _pack_sort_key(*parts: np.ndarray) -> np.ndarray:
    key = parts[0].astype(np.int64)
    for part in parts[1:]:
        key <<= _RANK_BITS
        key |= part
    return key


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the sample suffixes by ranking their leading triples, recursing if any ranks tie."""
    # The first half ends with a triple that reaches the padding, so no comparison runs past it.
    halves = np.arange(1, size + 1, 3, dtype=np.int32), np.arange(
        2, size, 3, dtype=np.int32
    )
    sample = np.concatenate(halves)
    order, ranks = _rank_triples(
        _pack_sort_key(text[sample], text[1:][sample], text[2:][sample])
    )
    return sample[
        order if ranks[order[-1]] == len(sample) else build_suffix_array(ranks)
    ]


def _rank_triples(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the triples and their 1-based dense ranks."""
    order = np.argsort(triples)
    ranks = np.empty(len(triples), np.int32)
    ranks[order] = np.cumsum(run_start_mask(triples[order]), dtype=np.int32)
    return order.astype(np.int32), ranks


def _merge_nonsample_suffixes(
    text: np.ndarray, ranks: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at multiples of three, and merge them with the sorted sample."""

    def build_pair_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], ranks[1:][starts])

    def build_triple_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], text[1:][starts], ranks[2:][starts])

    indices = np.arange((size + 2) // 3)
    sorted_keys = np.sort(_pack_sort_key(build_pair_key(3 * indices), indices))
    nonsample = 3 * (sorted_keys & ((1 << _RANK_BITS) - 1))
    is_mod1 = sample % 3 == 1
    merge_positions = (
        indices
        + np.searchsorted(build_pair_key(sample[is_mod1]), sorted_keys >> _RANK_BITS)
        + np.searchsorted(
            build_triple_key(sample[~is_mod1]), build_triple_key(nonsample)
        )
    )
    merged = np.full(size, -1, np.int32)
    merged[merge_positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limit``."""
    windows = sliding_window_view(np.pad(data, (0, _BYTES_PER_STEP)), _BYTES_PER_STEP)
    lengths = np.full(len(left_starts), limit)
    active = np.arange(len(left_starts))
    for offset in range(0, limit, _BYTES_PER_STEP):
        mismatches = (
            windows[left_starts[active] + offset]
            != windows[right_starts[active] + offset]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active[has_mismatch]] = np.minimum(
            offset + mismatches[has_mismatch].argmax(axis=1), limit
        )
        active = active[~has_mismatch]
    return lengths
