"""Cumulative-link ordinal regression: one score from shared weights, and ordered thresholds between the grades.

The model is ``P(grade > k) = sigmoid(score - thresholds[k])`` (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerfold.llm.ragged import SparseRows

BATCH_ROWS = 32
MIN_STEPS = 1500
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with shared ``weights``, ascending ``grades``, and ascending ``thresholds`` between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        return -np.diff(
            _tail_probabilities(features.times(self.weights), self.thresholds), axis=1
        )


def fit_ordinal(
    features: SparseRows,
    ratings: np.ndarray,
    num_features: int,
    epochs: int = 12,
    rate: float = 2.0,
    l1_penalty: float = 3e-5,
) -> OrdinalModel:
    """Fit ``num_features`` weights by maximum likelihood, with ``l1_penalty`` per row. Requires at least one rating.

    Uses AdaGrad dual averaging (Duchi et al., 2011), which keeps a weight at exactly 0 unless its accumulated
    gradient exceeds the penalty. The many words that occur in a few rated texts by chance therefore get no weight.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    weights = np.zeros(num_features)
    grad_sum = np.zeros(num_features)
    grad_sq_sum = np.full(num_features, 1e-2)
    threshold_grad_sq_sum = np.ones(len(thresholds))

    def update_weights(columns: np.ndarray | slice, rows_seen: int) -> None:
        shrunk_grad = np.maximum(np.abs(grad_sum[columns]) - l1_penalty * rows_seen, 0)
        weights[columns] = (
            -rate
            * np.sign(grad_sum[columns])
            * shrunk_grad
            / np.sqrt(grad_sq_sum[columns])
        )

    rng = np.random.default_rng(0)
    num_steps = max(epochs * len(ranks) // BATCH_ROWS, MIN_STEPS)
    for step in range(num_steps):
        row_indices = rng.integers(len(ranks), size=BATCH_ROWS)
        batch = features.take(row_indices)
        columns, inverse = np.unique(batch.columns, return_inverse=True)
        update_weights(columns, step * BATCH_ROWS)
        score_grad, threshold_grad = _gradients(
            batch.times(weights), thresholds, ranks[row_indices]
        )
        weight_grad = np.bincount(
            inverse, np.repeat(score_grad, np.diff(batch.offsets)) * batch.values
        )
        grad_sum[columns] += weight_grad
        grad_sq_sum[columns] += weight_grad**2
        threshold_grad_sq_sum += threshold_grad**2
        thresholds = _enforce_ascending(
            thresholds - rate * threshold_grad / np.sqrt(threshold_grad_sq_sum)
        )
    update_weights(slice(None), num_steps * BATCH_ROWS)
    return OrdinalModel(weights, grades, thresholds)


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(rank >= k)`` for every rank ``k``, followed by a column of zeros."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    tail_probs = _tail_probabilities(scores, thresholds)
    row_indices = np.arange(len(ranks))
    num_bounds = len(thresholds) + 2
    prob_at_least = tail_probs[row_indices, ranks]
    prob_above = tail_probs[row_indices, ranks + 1]
    gap_term = 1 / np.expm1(np.diff(thresholds, prepend=-np.inf, append=np.inf))[ranks]
    lower_grad = np.bincount(ranks, 1 - prob_at_least + gap_term, num_bounds)
    upper_grad = np.bincount(ranks + 1, -prob_above - gap_term, num_bounds)
    return prob_at_least + prob_above - 1, (lower_grad + upper_grad)[1:-1]


def _enforce_ascending(thresholds: np.ndarray) -> np.ndarray:
    gaps = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(np.sort(thresholds) - gaps) + gaps
