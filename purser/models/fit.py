"""Predictions and summary tables for fitted logit and probit models."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.columns import (
    column,
    prevent_inlining,
    constant_array,
    tree_reduce,
)
from purser.functions.tails import chi_square_p_value, normal_p_value
from purser.models.design import INTERCEPT
from purser.models.links import LINKS
from purser.models.terms import TermLayout, Terms
from purser.runtime import create_small_df

# Half-width of a 95% confidence interval, in standard errors.
Z_CRITICAL_95 = 1.959964


@dataclass(frozen=True)
class FitResult:
    """Coefficient estimates by term, intercept first, with fit diagnostics.

    `redundant` terms are collinear with earlier terms and have no estimate. `diverging` terms
    separate the two classes, so they have no finite maximum likelihood estimate.
    """

    link: str
    n: int
    n_positive: int
    estimates: dict[str, float]
    std_errors: dict[str, float | None]
    log_likelihood: float
    iterations: int
    converged: bool
    redundant: list[str]
    diverging: list[str]

    @property
    def df_model(self) -> int:
        """Model degrees of freedom: the number of non-intercept terms, including redundant ones."""
        return len(self.estimates) + len(self.redundant) - 1

    @property
    def null_log_likelihood(self) -> float:
        """The maximized log-likelihood of the intercept-only model."""
        counts = (self.n_positive, self.n - self.n_positive)
        return float(sum(count * math.log(count / self.n) for count in counts if count))

    @property
    def pseudo_r2(self) -> float | None:
        """McFadden's pseudo R-squared, or None if only one class is present."""
        baseline = self.null_log_likelihood
        return 1 - self.log_likelihood / baseline if baseline else None

    @property
    def problems(self) -> list[str]:
        """Warning messages for collinearity, separation and non-convergence."""
        problems = (
            [f"redundant terms left out: {self.redundant}"] if self.redundant else []
        )
        if self.diverging:
            problems.append(f"separation, so no finite estimate for: {self.diverging}")
        elif not self.converged:
            problems.append(f"no convergence in {self.iterations} iterations")
        return problems

    def predictor(self, terms: Terms) -> Column:
        """Build the linear predictor, looking up categorical coefficients in an array by code."""
        layout = TermLayout.of(terms)
        estimates = [self.estimates.get(name, 0.0) for name in terms]
        contributions = [F.lit(self.estimates[INTERCEPT])]
        for source, value in enumerate(layout.sources):
            coef_by_code = {
                code: estimates[term]
                for code, term in layout.terms_by_code(source).items()
            }
            if 0 not in coef_by_code:
                coef_lookup = [
                    coef_by_code.get(code, 0.0) for code in range(max(coef_by_code) + 1)
                ]
                contributions.append(
                    F.zeroifnull(F.get(constant_array(coef_lookup, "double"), value))
                )
            elif coef_by_code[0]:
                contributions.append(value * coef_by_code[0])
        return tree_reduce(operator.add, contributions)

    def predict(self, df: DataFrame, terms: Terms, name: str) -> DataFrame:
        """Add the predicted probability of the positive class as column `name`."""
        predictor_df = df.withColumn(name, prevent_inlining(self.predictor(terms)))
        return predictor_df.withColumn(name, LINKS[self.link].probability(column(name)))


def likelihood_ratio_test(
    ll_full: float, ll_reduced: float, dof: int
) -> tuple[float, float | None]:
    """Return the test statistic and p-value from the log-likelihoods of two nested models."""
    statistic = max(2 * (ll_full - ll_reduced), 0.0)
    return statistic, chi_square_p_value(statistic, dof) if dof else None


def coefficient_table(spark: SparkSession, fits: Mapping[str, FitResult]) -> DataFrame:
    """Return the estimate, standard error, z-test and 95% confidence interval per model and term."""
    rows = []
    for model, fit in fits.items():
        for term in [*fit.estimates, *fit.redundant]:
            estimate = fit.estimates.get(term)
            std_error = fit.std_errors.get(term)
            inference = (None,) * 4
            if std_error:
                z = estimate / std_error
                half_width = Z_CRITICAL_95 * std_error
                inference = (
                    z,
                    normal_p_value(z),
                    estimate - half_width,
                    estimate + half_width,
                )
            rows.append((model, term, estimate, std_error, *inference))
    return create_small_df(
        spark,
        rows,
        "model string, term string, estimate double, std_error double, z double, "
        "p_value double, ci_low double, ci_high double",
    )


def fit_statistics(spark: SparkSession, fits: Mapping[str, FitResult]) -> DataFrame:
    """Return each model's goodness of fit against the null model, and its convergence status."""
    rows = [
        (
            model,
            fit.n,
            fit.df_model,
            fit.n - fit.df_model - 1,
            fit.log_likelihood,
            fit.null_log_likelihood,
            fit.pseudo_r2,
            *likelihood_ratio_test(
                fit.log_likelihood, fit.null_log_likelihood, fit.df_model
            ),
            fit.iterations,
            fit.converged,
            "; ".join(fit.problems) or None,
        )
        for model, fit in fits.items()
    ]
    return create_small_df(
        spark,
        rows,
        "model string, n bigint, df_model int, df_resid bigint, log_likelihood double, "
        "null_log_likelihood double, pseudo_r2 double, lr_stat double, lr_p_value double, "
        "iterations int, converged boolean, problems string",
    )
