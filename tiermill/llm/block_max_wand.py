"""Block-max WAND (Ding and Suel, 2011) over one segment of an inverted index.

Each query tracks a threshold: the minimum score required to enter its top k. Cursors on the query's
posting lists are sorted by document, and the pivot is the first cursor at which the cumulative
upper bound reaches the threshold. From the pivot onwards, per-block maxima give a tighter bound,
which is used to skip blocks. To vectorize with numpy, queries are processed in batches, and the
remaining document range is evaluated at once instead of one document at a time.

Each term's contribution is rounded to an integer multiple of ``SCORE_UNIT``. Sums are therefore
exact in any order, so identical documents get the same score in every shard. Bounds are computed in
single precision with an error margin, so they always hold.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiermill.llm.batches import offsets, concat_ranges, run_start_indices

SCORE_UNIT = 2.0**-30

_BLOCK_DOCS = 64
# Maximum number of cells in the dense document-term table that caches the longest posting lists.
_TABLE_CELLS = 1 << 22
# Approximate number of cells and postings processed per query batch.
_BATCH_CELLS = 1 << 21
_PROBED_CELLS = 1 << 16


class TopDocuments:
    """Running top-k results for a set of queries, indexed from 0.

    ``queries``, ``doc_ids`` and ``scores`` are sorted by query, then by descending score, with ties
    broken by the smaller id. ``thresholds`` holds each query's minimum competitive score.
    """

    def __init__(self, k: int, n_queries: int = 1) -> None:
        self.k = k
        self.queries, self.doc_ids = np.zeros((2, 0), np.int64)
        self.scores = np.zeros(0)
        self.thresholds = np.ones(n_queries)
        self.scored = 0

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge fully scored documents into the top k. Inputs must be sorted by query."""
        self.scored += len(doc_ids)
        is_competitive = scores >= self.thresholds[queries]
        if not is_competitive.any():
            return
        start, end = np.searchsorted(self.queries, [queries[0], queries[-1] + 1])
        current = self.queries, self.doc_ids, self.scores
        queries, doc_ids, scores = (
            np.append(old[start:end], new[is_competitive])
            for old, new in zip(current, (queries, doc_ids, scores))
        )
        order = np.lexsort((doc_ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.thresholds[queries[kth]] = scores[kth]
        self.queries, self.doc_ids, self.scores = (
            np.concatenate([old[:start], new[top_k], old[end:]])
            for old, new in zip(current, (queries, doc_ids, scores))
        )


class _QueryTerms(NamedTuple):
    """The query row, posting list index and weight of each term in a batch."""

    rows: np.ndarray
    lists: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> _QueryTerms:
        return _QueryTerms(*(field[mask] for field in self))


class Segment:
    """Posting lists with per-list and per-block upper bounds.

    ``terms`` is sorted, and list ``i`` is the next ``list_sizes[i]`` entries of ``docs`` (ascending
    indices into ``doc_ids``) and of ``impacts``. A term contributes weight times impact to a score.
    The longest lists are also stored as columns of a dense table for direct lookup by document.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._docs = docs
        self._impacts = impacts
        self._terms = pa.array(terms)
        self._n_blocks = (len(doc_ids) - 1) // _BLOCK_DOCS + 1
        self._padded_size = self._n_blocks * _BLOCK_DOCS
        self._list_bounds = offsets(list_sizes)
        self._list_max = np.maximum.reduceat(impacts, self._list_bounds[:-1])
        self._first_blocks = docs[self._list_bounds[:-1]] // _BLOCK_DOCS
        self._keys = np.repeat(np.arange(len(terms)) * self._padded_size, list_sizes)
        self._keys += docs

        block_starts = run_start_indices(self._keys // _BLOCK_DOCS)
        self._block_bounds = np.searchsorted(block_starts, self._list_bounds)
        self._blocks = docs[block_starts] // _BLOCK_DOCS
        self._block_max = np.maximum.reduceat(impacts, block_starts)

        by_length = np.argsort(-list_sizes)
        self._columns = np.argsort(by_length)
        dense_lists = by_length[: _TABLE_CELLS // self._padded_size]
        self._traversed = np.where(self._columns < len(dense_lists), 0, list_sizes)
        postings = concat_ranges(
            self._list_bounds[dense_lists], list_sizes[dense_lists]
        )
        columns = np.repeat(self._columns[dense_lists], list_sizes[dense_lists])
        self._table = np.zeros((self._padded_size, len(dense_lists)))
        self._table[docs[postings], columns] = impacts[postings]
        self._rough_table = self._table.astype(np.float32)
        self._table_max = self._rough_table.reshape(
            self._n_blocks, _BLOCK_DOCS, -1
        ).max(axis=1)

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        top: TopDocuments,
        queries: np.ndarray | int = 0,
    ) -> None:
        """Collect all competitive documents into ``top``. Weights are in score units.

        ``queries`` holds the query index of each term, in ascending order.
        """
        list_ids = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        matched = _QueryTerms(
            np.broadcast_to(queries, len(terms)), list_ids, weights
        ).where(list_ids >= 0)
        costs = np.bincount(matched.rows, self._traversed[matched.lists]) + sum(
            self._table.shape
        )
        batch_ids = (offsets(costs) // _BATCH_CELLS)[matched.rows]
        for start, end in pairwise([*run_start_indices(batch_ids), len(batch_ids)]):
            rows, list_ids, weights = (field[start:end] for field in matched)
            query_ids = np.arange(rows[0], rows[-1] + 1)
            self._search_batch(
                query_ids, _QueryTerms(rows - query_ids[0], list_ids, weights), top
            )

    def _search_batch(
        self, queries: np.ndarray, terms: _QueryTerms, top: TopDocuments
    ) -> None:
        thresholds = top.thresholds[queries]
        block_mask = self._from_pivot(terms, thresholds)
        terms = terms.where(block_mask[:, -1][terms.rows])
        is_sparse = self._traversed[terms.lists] > 0
        sparse_terms = terms.where(is_sparse)
        dense_terms = terms.where(~is_sparse)
        weights = np.zeros((len(queries), self._table.shape[1]))
        weights[dense_terms.rows, self._columns[dense_terms.lists]] = (
            dense_terms.weights
        )
        weights_f32 = weights.astype(np.float32)
        cutoffs = self._less_margin(thresholds)

        upper_bounds = (
            self._block_ceilings(sparse_terms, len(queries))
            + weights_f32 @ self._table_max.T
        )
        block_mask &= upper_bounds >= cutoffs[:, None]
        is_active = block_mask.any(axis=1)
        blocks = np.flatnonzero(block_mask.any(axis=0))
        if not len(blocks):
            return
        start = blocks[0] * _BLOCK_DOCS
        stop = (blocks[-1] + 1) * _BLOCK_DOCS
        queries = queries[is_active]
        weights = weights[is_active]
        cutoffs = cutoffs[is_active]
        sparse_terms = sparse_terms.where(is_active[sparse_terms.rows])
        sparse_terms = sparse_terms._replace(rows=offsets(is_active)[sparse_terms.rows])

        sparse_scores = self._traverse(sparse_terms, len(queries), start, stop)
        estimates = weights_f32[is_active] @ self._rough_table[start:stop].T
        estimates += sparse_scores
        rows, doc_offsets = self._candidates(estimates, cutoffs, top.k)
        scores = sparse_scores[rows, doc_offsets] + self._probe(
            weights, rows, start + doc_offsets
        )
        top.offer(queries[rows], self._doc_ids[start + doc_offsets], scores)

    def _from_pivot(self, terms: _QueryTerms, thresholds: np.ndarray) -> np.ndarray:
        """Flag the blocks where the cumulative list upper bound reaches each query's threshold."""
        upper_bounds = np.rint(terms.weights * self._list_max[terms.lists])
        flat_indices = terms.rows * self._n_blocks + self._first_blocks[terms.lists]
        increments = np.bincount(
            flat_indices, upper_bounds, len(thresholds) * self._n_blocks
        )
        return (
            increments.reshape(-1, self._n_blocks).cumsum(axis=1) >= thresholds[:, None]
        )

    def _block_ceilings(self, terms: _QueryTerms, n_rows: int) -> np.ndarray:
        """Return an upper bound on the score from ``terms`` for each query and block."""
        starts = self._block_bounds[terms.lists]
        ends = self._block_bounds[terms.lists + 1]
        return _accumulate_scores(
            terms, starts, ends, self._blocks, self._block_max, n_rows, self._n_blocks
        )

    def _seek(self, list_ids: np.ndarray, doc: int) -> np.ndarray:
        """Return the index of each list's first posting at or after ``doc``."""
        if doc in (0, self._padded_size):
            return self._list_bounds[list_ids + (doc > 0)]
        starts = self._list_bounds[list_ids]
        ends = self._list_bounds[list_ids + 1]
        starts_before = self._docs[starts] < doc
        ends_before = self._docs[ends - 1] < doc
        positions = np.where(ends_before, ends, starts)
        needs_search = starts_before & ~ends_before
        keys = list_ids[needs_search].astype(np.int64) * self._padded_size + doc
        positions[needs_search] = np.searchsorted(self._keys, keys)
        return positions

    def _traverse(
        self, terms: _QueryTerms, n_rows: int, start: int, stop: int
    ) -> np.ndarray:
        """Sum the contributions of ``terms`` for each query and document in ``[start, stop)``."""
        starts = self._seek(terms.lists, start)
        ends = self._seek(terms.lists, stop)
        return _accumulate_scores(
            terms, starts, ends, self._docs, self._impacts, n_rows, stop
        )[:, start:]

    def _candidates(self, estimates: np.ndarray, cutoffs: np.ndarray, k: int) -> tuple:
        """Return query rows and document offsets that meet the cutoff and may be in the top k."""
        is_candidate = estimates >= cutoffs[:, None]
        rows_to_prune = np.flatnonzero(is_candidate.sum(axis=1) > k)
        if len(rows_to_prune):
            row_scores = estimates[rows_to_prune]
            kth_lower_bound = self._less_margin(
                np.partition(row_scores, -k, axis=1)[:, -k]
            )
            is_candidate[rows_to_prune] &= (
                row_scores >= self._less_margin(kth_lower_bound)[:, None]
            )
        return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])

    def _less_margin(self, scores: np.ndarray) -> np.ndarray:
        """Subtract a conservative error margin, staying positive to exclude unmatched documents.

        Each dense table column adds at most 2^-24 of relative error, plus half a score unit.
        """
        error_terms = self._table.shape[1] + 8
        return np.maximum(
            scores * (1 - error_terms * 2.0**-23) - error_terms, 0.25
        ).astype(np.float32)

    def _probe(
        self, weights: np.ndarray, rows: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute the exact dense table contribution for the given (query, document) pairs."""
        scores = np.zeros(len(rows))
        chunk_size = _PROBED_CELLS // self._table.shape[1] + 1
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = np.rint(
                weights[rows[chunk]] * self._table[docs[chunk]]
            ).sum(axis=1)
        return scores


def _accumulate_scores(
    terms: _QueryTerms,
    starts: np.ndarray,
    ends: np.ndarray,
    columns: np.ndarray,
    impacts: np.ndarray,
    n_rows: int,
    n_cols: int,
) -> np.ndarray:
    """Sum each term's weighted impacts in ``[start, end)``, grouped by query row and column."""
    sizes = ends - starts
    entries = concat_ranges(starts, sizes)
    scores = np.repeat(terms.weights, sizes)
    flat_indices = np.repeat(terms.rows * n_cols, sizes)
    scores *= impacts.take(entries)
    flat_indices += columns.take(entries)
    return np.bincount(
        flat_indices, np.rint(scores, out=scores), n_rows * n_cols
    ).reshape(n_rows, n_cols)
