"""A task-local block of a design matrix, with categorical terms stored as indices, not one-hot."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SignedRows:
    """Design matrix rows of `width` terms, negated where the label is 0.

    The dot product of a signed row and a coefficient vector is that row's margin.

    `numbers` holds the numeric terms at `positions`; the first is the intercept, which equals the
    row's sign. Each array in `categories` holds the term index of every row's active indicator, or
    `width` if it has none. The cost per row is therefore independent of the number of levels.
    """

    width: int
    numbers: np.ndarray
    positions: list[int]
    categories: list[np.ndarray]

    def margins(self, coefs: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the coefficients."""
        category_effects = sum(
            np.append(coefs, 0.0)[terms] for terms in self.categories
        )
        return (
            self.numbers @ coefs[self.positions] + self.numbers[:, 0] * category_effects
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        totals = np.zeros(self.width)
        totals[self.positions] = weights @ self.numbers
        return totals + sum(
            self._sums(t, weights * self.numbers[:, 0]) for t in self.categories
        )

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix, X'WX."""
        weighted = self.numbers.T * weights
        gram = np.zeros((self.width + 1, self.width + 1))
        gram[np.ix_(self.positions, self.positions)] = weighted @ self.numbers
        for terms in self.categories:
            cross = np.array(
                [self._sums(terms, row * self.numbers[:, 0]) for row in weighted]
            )
            gram[self.positions, :-1] += cross
            gram[:-1, self.positions] += cross.T
            for other_terms in self.categories:
                np.add.at(gram.ravel(), terms * (self.width + 1) + other_terms, weights)
        return gram[:-1, :-1]

    def _sums(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(terms, values, self.width + 1)[:-1]
