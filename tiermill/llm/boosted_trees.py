"""Histogram-based gradient boosting for labels in [0, 1], with trees stored in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 64


class BoostingSettings(NamedTuple):
    """Hyperparameters for ensemble size, learning rate and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 3.0
    min_leaf_rows: int = 3
    min_gain: float = 2.0


class Forest(NamedTuple):
    """Complete binary trees stored contiguously, with ``2**depth`` entries per tree in each array.

    Internal nodes are indexed from 1, and node ``i`` has children ``2i`` and ``2i + 1``. A row goes
    right if its feature value exceeds the threshold, which is infinite for unsplit nodes.
    """

    prior: float
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict a probability for each row, traversing all trees at once, level by level."""
        n_leaves = 1 << self.depth
        tree_offsets = np.arange(0, len(self.leaves), n_leaves)
        nodes = np.ones((len(rows), len(tree_offsets)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(
                rows, self.features[tree_offsets + nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_offsets + nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_offsets + nodes - n_leaves].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> Forest:
    """Fit gradient-boosted trees with log loss. With no training rows, the model predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, rows.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_leaves = 1 << settings.depth
    features = np.zeros((settings.trees, n_leaves), np.intp)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros(features.shape)

    logits = np.full(len(rows), prior)
    for tree in range(settings.trees):
        predictions = _sigmoid(logits)
        gradients = predictions - labels
        hessians = predictions * (1 - predictions)
        node_ids = np.zeros(len(rows), np.intp)
        for level in range(settings.depth):
            nodes = slice(1 << level, 2 << level)
            feature, split_bin = _find_best_splits(
                bins, node_ids, 1 << level, gradients, hessians, settings
            )
            features[tree, nodes], thresholds[tree, nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], np.arange(len(rows))] > split_bin[node_ids]
            )
        newton_steps = -np.bincount(node_ids, gradients, n_leaves)
        newton_steps = newton_steps / (
            np.bincount(node_ids, hessians, n_leaves) + settings.l2
        )
        leaves[tree] = settings.learning_rate * newton_steps
        logits += leaves[tree, node_ids]
    return Forest(
        prior, settings.depth, features.ravel(), thresholds.ravel(), leaves.ravel()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin; the last edge is infinite.

    Half of the edges are placed at quantiles. The rest go in the widest gaps between values, which
    separate clusters of rows but rarely coincide with a quantile.
    """
    sorted_values = np.sort(values)
    midpoints = (sorted_values[:-1] + sorted_values[1:]) / 2
    quantiles = np.arange(1, _BINS // 2) * len(midpoints) // (_BINS // 2)
    widest_gaps = np.argsort(np.diff(sorted_values), kind="stable")[-_BINS // 2 :]
    edges = (
        np.unique(midpoints[np.concatenate([quantiles, widest_gaps])])
        if len(midpoints)
        else midpoints
    )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    flat_indices = bins + node_ids * _BINS

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * _BINS) for indices in flat_indices
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, _BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    left = np.stack(
        [
            build_cumulative_histograms(weights)
            for weights in (gradients, hessians, None)
        ]
    )
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    has_min_rows = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        has_min_rows, score(left) + score(right) - score(parent), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(
        gains.max(axis=1) > settings.min_gain, split_bin, _BINS - 1
    )
