"""Newton-Raphson routines for fitting one model, on matrices of at most terms x terms.

Terms are scaled to [-1, 1], so the step size bounds the change in any margin.
"""

from __future__ import annotations

import numpy as np

from purser.models.links import LINKS
from purser.models.rows import SignedRows

MAX_ITERATIONS = 35

# A fit has converged once every coefficient update is smaller than this.
SETTLED_STEP = 1e-7
# The likelihood has plateaued once the predicted gain is below this for two consecutive steps.
NEGLIGIBLE_GAIN = 1e-8
# A term is collinear if earlier terms leave less than this fraction of its variance unexplained.
REDUNDANT_SHARE = 1e-10

# Relative tolerance for log-likelihood decreases caused by floating-point summation order.
_ROUNDING = 1e-9
# Information below this fraction of the total is indistinguishable from rounding error.
_NOISE = 1e-14


def compute_likelihood_sums(
    link: str, rows: SignedRows, term_indices: list[int], beta: np.ndarray
) -> np.ndarray:
    """Pack the log-likelihood, row count, gradient and information matrix into one additive matrix.

    Row 0 holds the log-likelihood and row count. The remaining rows hold the gradient in column 0,
    followed by the information matrix. `beta` has one coefficient per entry of `term_indices`.
    """
    coefficients = np.zeros(rows.width)
    coefficients[term_indices] = beta
    row_terms = LINKS[link].row_terms(rows.margins(coefficients))
    sums = np.zeros((len(term_indices) + 1, len(term_indices) + 1))
    sums[0, :2] = row_terms.log_likelihood.sum(), len(rows.numbers)
    sums[1:, 0] = rows.totals(row_terms.slope)[term_indices]
    sums[1:, 1:] = rows.products(row_terms.curvature)[
        np.ix_(term_indices, term_indices)
    ]
    return sums


class NewtonSolver:
    """Newton-Raphson solver. The caller computes the sums at `trial` and passes them to `advance`.

    A step that lowers the likelihood is halved. Step halving does not help in flat regions far from
    the optimum, so a warm start is reset to zero as soon as the likelihood drops or the
    information matrix is singular.
    """

    def __init__(self, start: np.ndarray) -> None:
        self.iterations = 0
        self._begin(start)

    @property
    def levelled_off(self) -> bool:
        """Whether the likelihood has plateaued while some coefficient is still changing."""
        return self.idle_steps >= 2 and not self.settled

    @property
    def finished(self) -> bool:
        """Whether the solver has converged, plateaued or reached the iteration limit."""
        return (
            self.settled or self.levelled_off or self.iterations >= self.last_iteration
        )

    def advance(self, sums: np.ndarray) -> None:
        """Choose the next trial point from the `compute_likelihood_sums` at the current one."""
        self.iterations += 1
        (log_likelihood, n), gradient, information = (
            sums[0, :2],
            sums[1:, 0],
            sums[1:, 1:],
        )
        chance_log_likelihood = n * np.log(0.5)
        is_worse = not log_likelihood >= max(
            self.log_likelihood, chance_log_likelihood
        ) * (1 + _ROUNDING)
        if self.borrowed and (is_worse or _is_singular(information)):
            self._begin(np.zeros_like(self.trial))
        elif is_worse:
            self.trial = (self.trial + self.accepted) / 2
        else:
            self.accepted, self.log_likelihood = self.trial, log_likelihood
            self.earlier_covariance, self.covariance = (
                self.covariance,
                _inverse_or_pinv(information),
            )
            step = self.covariance @ gradient
            self.trial = self.accepted + step
            self.settled = bool(np.abs(step).max() < SETTLED_STEP)
            self.idle_steps = (
                self.idle_steps + 1 if abs(gradient @ step) < NEGLIGIBLE_GAIN else 0
            )

    def _begin(self, start: np.ndarray) -> None:
        self.trial = self.accepted = start
        self.borrowed = bool(start.any())
        self.last_iteration = self.iterations + MAX_ITERATIONS
        self.log_likelihood = -np.inf
        self.covariance = self.earlier_covariance = np.zeros((len(start), len(start)))
        self.idle_steps, self.settled = 0, False


def update_warm_start(
    link: str, rows: SignedRows, term_indices: list[int], state: np.ndarray
) -> None:
    """Update the running warm-start `state` in place with a block of rows.

    `state` holds the information matrix, plus a last column of information times estimate.

    A partition's first block is fitted in memory. Each later block takes a single Newton step from
    the current estimate (Luo and Song, 2020), so every row contributes while only one block is
    held in memory.
    """
    if state.any():
        beta = pool_estimates(state[:, :-1], state[:, -1])
    else:
        independent_terms = find_independent_terms(
            rows.products(np.ones(len(rows.numbers))), term_indices
        )
        solver = NewtonSolver(np.zeros(len(independent_terms)))
        beta = np.zeros(len(term_indices))
        while not solver.finished and not solver.idle_steps:
            solver.advance(
                compute_likelihood_sums(link, rows, independent_terms, solver.trial)
            )
        beta[np.isin(term_indices, independent_terms)] = (
            solver.trial if solver.idle_steps else solver.accepted
        )
    sums = compute_likelihood_sums(link, rows, term_indices, beta)
    state[:, :-1] += sums[1:, 1:]
    state[:, -1] += sums[1:, 1:] @ beta + sums[1:, 0]


def pool_estimates(
    information: np.ndarray, weighted_estimates: np.ndarray
) -> np.ndarray:
    """Return the information-weighted mean of partial fits; 0 in directions with no information."""
    ridge = _NOISE * (np.trace(information) + 1)
    return (
        _inverse_or_pinv(information + ridge * np.eye(len(information)))
        @ weighted_estimates
    )


def find_independent_terms(
    gram_matrix: np.ndarray, term_indices: list[int]
) -> list[int]:
    """Return the intercept and each given term that is linearly independent of those before it."""
    submatrix = gram_matrix[np.ix_(term_indices, term_indices)]
    cholesky = np.zeros_like(submatrix)
    independent_terms = {0}
    for i, term in enumerate(term_indices):
        residual = submatrix[i, i:] - cholesky[:i, i] @ cholesky[:i, i:]
        if residual[0] > REDUNDANT_SHARE * submatrix[i, i]:
            cholesky[i, i:] = residual / np.sqrt(residual[0])
            independent_terms.add(term)
    return [term for term in term_indices if term in independent_terms]


def _is_singular(information: np.ndarray) -> bool:
    """Return whether the information matrix, scaled to unit diagonal, is numerically singular."""
    scales = np.sqrt(np.diag(information).clip(min=1e-300))
    return np.linalg.eigvalsh(information / np.outer(scales, scales))[0] < _NOISE


def _inverse_or_pinv(information: np.ndarray) -> np.ndarray:
    """Invert the matrix, falling back to the pseudo-inverse if it is singular."""
    try:
        return np.linalg.inv(information)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(information, hermitian=True)
