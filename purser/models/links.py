"""Logit and probit links, each with a likelihood for fitting and a column expression for scoring."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.normal import SQRT_TWO_PI, mills_ratio, normal_cdf


class LikelihoodTerms(NamedTuple):
    """Per-row log-likelihood and its first and negated second derivatives w.r.t. the margin."""

    log_likelihood: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


class Link(NamedTuple):
    """A link function. `row_terms` takes margins: linear predictors, negated where the label is 0."""

    row_terms: Callable[[np.ndarray], LikelihoodTerms]
    probability: Callable[[Column], Column]


def _logit_terms(margin: np.ndarray) -> LikelihoodTerms:
    odds = np.exp(-np.abs(margin))
    tail_prob = odds / (1 + odds)
    return LikelihoodTerms(
        np.minimum(margin, 0) - np.log1p(odds),
        np.where(margin < 0, 1 - tail_prob, tail_prob),
        tail_prob * (1 - tail_prob),
    )


def _probit_terms(margin: np.ndarray) -> LikelihoodTerms:
    ratio = mills_ratio(np.abs(margin))
    log_density = -0.5 * margin**2 - np.log(SQRT_TWO_PI)
    density = np.exp(log_density)
    tail_prob = density * ratio
    slope = np.where(margin < 0, 1 / ratio, density / (1 - tail_prob))
    return LikelihoodTerms(
        np.where(margin < 0, log_density + np.log(ratio), np.log1p(-tail_prob)),
        slope,
        (slope * (slope + margin)).clip(0, 1),
    )


def _logistic(predictor: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-predictor))


LINKS = {
    "logit": Link(_logit_terms, _logistic),
    "probit": Link(_probit_terms, normal_cdf),
}
