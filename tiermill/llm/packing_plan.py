"""Plan sequence packing from a length histogram by non-negative least squares (Krell et al., 2021).

Plan size is bounded by the sequence capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SOLVER_STEPS = 60
# Rounding leaves some pieces unassigned, so each round refits the remainder.
_FIT_ROUNDS = 3


class PackingPlan(NamedTuple):
    """Run-length encoded slot assignments for pieces sorted by length.

    Run ``i`` starts at piece index ``first_pieces[i]``. It assigns ``per_sequence[i]`` pieces to
    each sequence starting at ``first_sequences[i]``, contiguously from offset ``first_offsets[i]``.
    ``shorter[n]`` is the number of pieces shorter than n.
    """

    n_sequences: int
    shorter: np.ndarray
    first_pieces: np.ndarray
    first_sequences: np.ndarray
    per_sequence: np.ndarray
    first_offsets: np.ndarray

    def slots_of(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence and offset from its 0-based rank among same-length pieces."""
        piece_ids = self.shorter[lengths] + ranks
        runs = np.searchsorted(self.first_pieces, piece_ids, "right") - 1
        seq_in_run, slot = np.divmod(
            piece_ids - self.first_pieces[runs], self.per_sequence[runs]
        )
        return (
            self.first_sequences[runs] + seq_in_run,
            self.first_offsets[runs] + slot * lengths,
        )


class _Run(NamedTuple):
    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Assign every piece a slot, given piece counts for each length from 0 to the capacity."""
    patterns = enumerate_full_patterns(histogram)
    repeats = np.zeros(len(patterns), np.int64)
    remaining = histogram
    for _ in range(_FIT_ROUNDS):
        repeats += _cap_repeats(
            patterns, _round_cumulatively(fit_repeats(patterns, remaining)), remaining
        )
        remaining = histogram - _count_pieces_used(
            patterns, repeats, len(histogram)
        ).astype(np.int64)

    pattern_starts = np.cumsum(repeats) - repeats
    rows, cols = np.nonzero(patterns * (repeats > 0)[:, None])
    lengths = patterns[rows, cols]
    offsets = np.cumsum(patterns, axis=1)[rows, cols] - lengths
    fitted = [lengths, pattern_starts[rows], repeats[rows], np.ones_like(rows), offsets]
    runs = np.vstack(
        [
            np.column_stack(fitted),
            *_pack_best_fit_decreasing(remaining, int(repeats.sum())),
        ]
    )
    sorted_runs = runs[np.argsort(runs[:, 0], kind="stable")]
    _, first_sequences, sequences, per_sequence, first_offsets = sorted_runs.T
    run_sizes = sequences * per_sequence
    return PackingPlan(
        n_sequences=int((first_sequences + sequences).max(initial=0)),
        shorter=np.cumsum(histogram) - histogram,
        first_pieces=np.cumsum(run_sizes) - run_sizes,
        first_sequences=first_sequences,
        per_sequence=per_sequence,
        first_offsets=first_offsets,
    )


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded patterns of up to three observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present[: capacity // 2 + 1])
    middle, shortest = (lengths[indices] for indices in np.tril_indices(len(lengths)))
    longest = capacity - middle - shortest
    return np.column_stack([longest, middle, shortest])[
        (longest >= middle) & is_present[longest]
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Residuals are measured in tokens because long pieces are the hardest to place afterwards. The
    solver uses the multiplicative update of Daube-Witherspoon and Muehllehner (1986).
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    is_usable = np.append(True, histogram[1:] > 0)[patterns].all(axis=1)
    candidates = np.asfortranarray(patterns[is_usable])

    def weighted_sums(counts: np.ndarray) -> np.ndarray:
        return sum((weights * counts)[lengths] for lengths in candidates.T)

    # Initialise one- and two-piece patterns at the full available count, and triples at a fraction.
    available = np.append(np.inf, histogram[1:])[candidates].min(axis=1)
    estimate = np.where(candidates[:, -1] > 0, available / len(histogram), available)
    target = weighted_sums(histogram)
    for _ in range(_SOLVER_STEPS):
        estimate *= target / weighted_sums(
            _count_pieces_used(candidates, estimate, len(histogram))
        )
    repeats = np.zeros(len(patterns))
    repeats[is_usable] = estimate
    return repeats


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, n_bins: int
) -> np.ndarray:
    used = sum(np.bincount(lengths, repeats, n_bins) for lengths in patterns.T)
    used[0] = 0
    return used


def _round_cumulatively(repeats: np.ndarray) -> np.ndarray:
    """Round the cumulative sum so that small fractions still add up to whole repeats."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)


def _cap_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Cap repeat counts so that they use no more pieces of any length than are available."""
    available = histogram.tolist()
    capped = np.zeros_like(repeats)
    for row in np.flatnonzero(repeats):
        lengths = [length for length in patterns[row].tolist() if length]
        n_repeats = min(
            int(repeats[row]), *(available[x] // lengths.count(x) for x in lengths)
        )
        capped[row] = n_repeats
        for length in lengths:
            available[length] -= n_repeats
    return capped


def _pack_best_fit_decreasing(
    histogram: np.ndarray, next_sequence: int
) -> Iterator[_Run]:
    """Pack pieces with best-fit decreasing, filling a range of sequences at a time."""
    capacity = len(histogram) - 1
    # Ranges of equally full sequences as (free_space, first, count), initially one empty per piece.
    open_ranges = [(capacity, next_sequence, int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, first, count = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            yield _Run(length, first, n_filled, per_sequence, capacity - free_space)
            remaining -= n_filled * per_sequence
            insort(open_ranges, (free_space - per_sequence * length, first, n_filled))
            if n_filled < count:
                insort(open_ranges, (free_space, first + n_filled, count - n_filled))
