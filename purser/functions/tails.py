"""P-values for the small number of test statistics produced by an aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

# Smaller p-values are reported as 0.
SMALLEST_P_VALUE = 1e-12

_PRECISION = 1e-15
_TINY = 1e-300


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value under the standard normal distribution."""
    return _zero_small_p_value(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability, using the incomplete gamma function."""
    if not 0 < statistic < math.inf:
        return _boundary_p_value(statistic)
    a, x = dof / 2, statistic / 2
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return _zero_small_p_value(
            prefactor
            / _evaluate_continued_fraction(
                x + 1 - a, lambda k: (k * (a - k), x + 2 * k + 1 - a)
            )
        )
    term = series = 1 / a
    while term > series * _PRECISION:
        a += 1
        term *= x / a
        series += term
    return _zero_small_p_value(1 - prefactor * series)


def f_p_value(statistic: float, df_between: int, df_within: int) -> float:
    """Return the upper-tail F-distribution probability, using the incomplete beta function."""
    odds = statistic * df_between / df_within
    if not 0 < odds < math.inf:
        return _boundary_p_value(odds)
    a, b = df_within / 2, df_between / 2
    prefactor = math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    )
    if odds > (b + 1) / (a + 1):
        return _zero_small_p_value(
            prefactor / a / _beta_continued_fraction(a, b, 1 / (1 + odds))
        )
    return _zero_small_p_value(
        1 - prefactor / b / _beta_continued_fraction(b, a, odds / (1 + odds))
    )


def _zero_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < SMALLEST_P_VALUE else p_value


def _boundary_p_value(statistic: float) -> float:
    return statistic if math.isnan(statistic) else float(statistic <= 0)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # With billions of rows two of the log-gammas nearly cancel, so subtract their Stirling series.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (a + b))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    def get_terms(k: int) -> tuple[float, float]:
        m = k // 2
        numerator = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return numerator * x / ((a + k - 1) * (a + k)), 1.0

    return _evaluate_continued_fraction(1.0, get_terms)


def _evaluate_continued_fraction(
    b0: float, get_terms: Callable[[int], tuple[float, float]]
) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) by Lentz's method; `get_terms(k)` is (ak, bk)."""
    value, c, d, prev_change = b0, b0, 0.0, math.inf
    for k in count(1):
        numerator, denominator = get_terms(k)
        c = (denominator + numerator / c) or _TINY
        d = 1 / ((denominator + numerator * d) or _TINY)
        value *= c * d
        change = abs(c * d - 1)
        if max(change, prev_change) < _PRECISION:
            return value
        prev_change = change
