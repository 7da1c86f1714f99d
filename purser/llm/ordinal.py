"""Cumulative-link regression (McCullagh 1980): P(grade > j) = sigmoid(x . w - threshold j)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
TOLERANCE = 1e-6
CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`, given one weight per column."""
        return self._product(weights, self.columns, self.rows, self.count)

    def transposed_times(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the matrix-vector product `X.T @ weights`, given one weight per row."""
        return self._product(weights, self.rows, self.columns, n_columns)

    def _product(
        self,
        weights: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        total = np.zeros(size)
        for start in range(0, len(self.values), CELLS_PER_BATCH):
            batch = slice(start, start + CELLS_PER_BATCH)
            products = self.values[batch] * weights.take(input_indices[batch])
            total += np.bincount(output_indices[batch], products, size)
        return total


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > j) for each score and each threshold j."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows, n_features: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `n_features` shared weights and ascending thresholds by L2-penalised maximum likelihood.

    `labels` must cover 0, 1, ... without gaps. The thresholds are parameterised as the first
    threshold and the logarithms of successive differences, which keeps them ordered.
    """
    if labels.max() == 0:
        return np.zeros(n_features), np.empty(0)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        scores = features.times(weights)
        logit_above = scores - cutpoints[labels + 1]
        logit_below = cutpoints[labels] - scores
        gap_factor = -np.expm1(logit_above + logit_below)
        loss = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(gap_factor)
        )
        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        gap_term = 1 / gap_factor - 1
        grad_cutpoints = np.bincount(labels, p_below + gap_term, len(cutpoints))
        grad_cutpoints -= np.bincount(labels + 1, p_above + gap_term, len(cutpoints))
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.diff(cutpoints[1:-1])
        )
        grad_weights = (
            features.transposed_times(p_above - p_below, n_features) + penalty * weights
        )
        return loss.sum() + penalty * weights @ weights / 2, np.append(
            grad_weights, grad_gaps
        )

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    marginal_logits = np.log(label_cdf / (1 - label_cdf))
    initial_params = np.concatenate(
        [np.zeros(n_features), marginal_logits[:1], np.log(np.diff(marginal_logits))]
    )
    with np.errstate(all="ignore"):
        fitted_params = _minimise_lbfgs(objective, initial_params)
    return fitted_params[:n_features], unpack_thresholds(fitted_params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` from the initial `params` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * gradient @ step:
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
