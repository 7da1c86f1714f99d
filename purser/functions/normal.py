"""Standard normal distribution functions for columns and arrays, which Spark and NumPy lack.

Both forms use the Mills ratio, the upper tail probability divided by the density. After the
substitution t = 4 / (4 + z), the ratio is t times a smooth function that a single polynomial
approximates to about 13 digits for all z >= 0, so relative precision holds even in the far tails.
"""

from __future__ import annotations

import math
from typing import TypeVar

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_TWO_PI = math.sqrt(2 * math.pi)

_MILLS_TRANSFORM_SCALE = 4.0
_POLYNOMIAL_DEGREE = 22

Values = TypeVar("Values", Column, np.ndarray)


def _exact_mills_ratio(z: float) -> float:
    if z < 5:
        return math.erfc(z / math.sqrt(2)) / 2 * SQRT_TWO_PI * math.exp(z * z / 2)
    # Use Laplace's continued fraction, which cannot underflow.
    denominator = z
    for depth in range(60, 0, -1):
        denominator = z + depth / denominator
    return 1 / denominator


def _fit_polynomial() -> list[float]:
    """Fit the polynomial in 2t - 1 and return its coefficients, highest degree first."""

    def scaled_mills_ratio(nodes: np.ndarray) -> list[float]:
        return [
            _exact_mills_ratio(_MILLS_TRANSFORM_SCALE / t - _MILLS_TRANSFORM_SCALE) / t
            for t in (nodes + 1) / 2
        ]

    return chebyshev.cheb2poly(
        chebyshev.chebinterpolate(scaled_mills_ratio, _POLYNOMIAL_DEGREE)
    )[::-1].tolist()


_POLYNOMIAL_COEFFICIENTS = _fit_polynomial()


def mills_ratio(z: Values) -> Values:
    """Return P(Z > z) divided by the density at z, for z >= 0."""
    t = _MILLS_TRANSFORM_SCALE / (z + _MILLS_TRANSFORM_SCALE)
    x = t * 2.0 - 1.0
    total = _POLYNOMIAL_COEFFICIENTS[0]
    for coefficient in _POLYNOMIAL_COEFFICIENTS[1:]:
        total = x * total + coefficient
    return t * total


def normal_density(z: Column) -> Column:
    """Return the standard normal density at z."""
    return F.exp(z * z * -0.5) / SQRT_TWO_PI


def normal_cdf(z: Column) -> Column:
    """Return P(Z <= z). `z` is used many times, so pass a plain column, not a long expression."""
    # Avoid branches so that Spark's subexpression elimination keeps the generated code compact.
    sign = F.signum(z)
    return (sign + 1) * 0.5 - sign * normal_density(z) * mills_ratio(F.abs(z))
