"""Sparse multinomial logistic regression, trained with follow-the-regularized-leader (FTRL)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Search grid for temperature scaling.
_TEMPERATURES = np.geomspace(0.05, 20, 241)


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` has the ``features`` and ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` has one entry per stored value."""
        is_nonempty = np.diff(self.bounds) > 0
        totals = np.zeros(len(is_nonempty))
        totals[is_nonempty] = np.add.reduceat(
            terms, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return totals

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from weights of shape (classes, features)."""
        return np.column_stack(
            [self.sums(row[self.features] * self.values) for row in weights]
        )


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.005
    epochs: int = 2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: SparseRows,
    labels: np.ndarray,
    row_indices: Sequence[int],
    shape: tuple[int, int],
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit weights of ``shape`` (classes, features) on the rows at ``row_indices``, in that order.

    Uses FTRL-Proximal (McMahan et al., 2013) with per-coordinate learning rates. A weight stays
    exactly zero until its accumulated gradient exceeds the L1 penalty. As in the paper, ``z``
    accumulates the adjusted gradients and ``n`` the squared gradients.
    """
    z = np.zeros(shape[::-1], np.float32)
    n = np.zeros(shape[::-1], np.float32)

    def solve_weights(z_values: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_values, -settings.l1, settings.l1) - z_values
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for row in [*row_indices] * settings.epochs:
        row_slice = slice(rows.bounds[row], rows.bounds[row + 1])
        features = rows.features[row_slice]
        values = rows.values[row_slice]
        active_z, active_n = z[features], n[features]
        sqrt_n = np.sqrt(active_n)
        weights = solve_weights(active_z, sqrt_n)
        errors = softmax(values @ weights)
        errors[labels[row]] -= 1
        gradient = np.outer(values, errors)
        active_n += gradient**2
        proximal_step = (np.sqrt(active_n) - sqrt_n) / settings.alpha
        z[features] = active_z + gradient - proximal_step * weights
        n[features] = active_n
    return solve_weights(z, np.sqrt(n)).T


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows, or 1 if there are none.

    Platt's label smoothing prevents the temperature from collapsing to zero when every row is
    classified correctly.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    shifted = logits - logits.max(axis=1, keepdims=True)

    def log_loss(temperature: float) -> float:
        scaled = shifted / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))
