"""Bayesian ridge regression fitted from an aggregated Gram matrix."""

from __future__ import annotations

import numpy as np

# Shape and rate of the Gamma priors on the noise and weight precisions.
_PRIOR = 1e-6
_MAX_EVIDENCE_ITERATIONS = 10_000


def bayesian_ridge(gram: np.ndarray, target_idx: int) -> np.ndarray:
    """Fit weights that predict column `target_idx` from the others; the target's weight is 0.

    `gram` holds the summed products of all pairs of columns, with a constant 1 as column 0. The
    intercept is not penalised, and the penalty is estimated with MacKay's (1992) evidence updates.
    """
    n, means = gram[0, 0], gram[0] / gram[0, 0]
    factor = _factorize_scatter_matrix(gram - n * np.outer(means, means))
    feature_idx = [i for i in range(1, len(means)) if i != target_idx]
    x = factor[:, feature_idx]
    y = factor[:, target_idx]
    u, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    eigenvalues = singular_values**2
    projected_xty = singular_values * (y @ u)

    # The penalty is the weight precision divided by the noise precision.
    penalty = y @ y / n + np.finfo(float).eps
    for _ in range(_MAX_EVIDENCE_ITERATIONS):
        coef = (projected_xty / (eigenvalues + penalty)) @ vt
        rss = ((y - x @ coef) ** 2).sum()
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        weight_precision = (effective_dof + 2 * _PRIOR) / (coef @ coef + 2 * _PRIOR)
        noise_precision = (n - effective_dof + 2 * _PRIOR) / (rss + 2 * _PRIOR)
        prev_penalty = penalty
        penalty = weight_precision / noise_precision
        if abs(penalty - prev_penalty) <= 1e-11 * penalty:
            break

    weights = np.zeros(len(means))
    weights[feature_idx] = coef
    weights[0] = means[target_idx] - means @ weights
    return weights


def _factorize_scatter_matrix(scatter: np.ndarray) -> np.ndarray:
    """Return a square factor R with `R.T @ R == scatter`, accurate even if column scales differ."""
    scales = np.sqrt(np.diag(scatter).clip(min=0))
    divisors = np.where(scales > 0, scales, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(divisors, divisors))
    return (eigenvectors * np.sqrt(eigenvalues.clip(min=0))).T * scales
