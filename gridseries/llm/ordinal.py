"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

P(grade > k) = sigmoid(x . weights - thresholds[k]). All grades share the same weights and differ
only in their thresholds, which are constrained to be increasing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS = 1500
_LEARNING_RATE = 0.15
_EPSILON = 1e-12


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseRows:
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """Model parameters: one weight per feature and ascending thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeding(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold. Each row sums to its expected grade."""
        logits = features.times(self.weights)[:, None] - self.thresholds
        return np.exp(-np.logaddexp(0, -logits))


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the log-likelihood of grades 0, 1, ..., minus `penalty` times the sum of weights.

    Weights are constrained to be non-negative, so this is an L1 (lasso) penalty and leaves most of
    them at exactly 0. Uses projected Adam with linear learning rate decay to optimise the weights,
    the first threshold and the logs of the gaps between thresholds.
    """
    n_weights = features.shape[1]
    n_thresholds = int(grades.max(initial=1))
    features_t = features.transposed()
    row_indices = np.arange(len(grades))

    def unpack_params(params: np.ndarray) -> tuple[OrdinalModel, np.ndarray]:
        gaps = np.exp(params[n_weights + 1 :])
        thresholds = np.cumsum(np.r_[params[n_weights], gaps])
        return OrdinalModel(params[:n_weights], thresholds), gaps

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model, gaps = unpack_params(params)
        tail_probs = np.c_[
            np.ones(len(grades)), model.exceeding(features), np.zeros(len(grades))
        ]
        p_lower = tail_probs[row_indices, grades]
        p_upper = tail_probs[row_indices, grades + 1]
        likelihood = p_lower - p_upper + _EPSILON
        lower_term = p_lower * (1 - p_lower) / likelihood
        upper_term = p_upper * (1 - p_upper) / likelihood
        threshold_grad = (
            np.bincount(grades, lower_term, n_thresholds + 1)[1:]
            - np.bincount(grades, upper_term, n_thresholds + 1)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        return np.r_[
            features_t.times(p_lower + p_upper - 1) + penalty,
            grad_suffix_sums * np.r_[1, gaps],
        ]

    params, first_moment, second_moment = np.zeros((3, n_weights + n_thresholds))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params)
        first_moment += (grad - first_moment) * 0.1
        second_moment += (grad**2 - second_moment) * 0.01
        update = (
            first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step) + _EPSILON)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * update
        params[:n_weights] = np.maximum(params[:n_weights], 0)
    return unpack_params(params)[0]
