"""Unpenalised maximum-likelihood logit and probit regression by distributed Newton steps.

Each step is one scan: every task sums the log-likelihood, gradient and observed information of its
rows, and Spark aggregates the partial sums. Models fitted on the same rows share every scan. An
initial scan pools approximate per-partition fits into a warm start, after which about three exact
steps reach convergence.

Spark's own generalised linear regression fits one model at a time, gives the expected rather than
the observed information for probit, and does not report which terms are collinear or cause
separation.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from purser.models import newton
from purser.models.design import INTERCEPT, add_intercept
from purser.models.fit import FitResult
from purser.models.links import LINKS
from purser.models.roles import label_as_numeric, labelled_rows
from purser.models.rows import SignedRows
from purser.models.terms import TermLayout, Terms
from purser.operators.blocks import combine_partitions, packed, sum_partitions
from purser.runtime import cached

log = logging.getLogger(__name__)

# Wider models start from zero, as solving for every block would cost more than the scans it saves.
WARM_START_TERMS = 100


class ModelSpec(NamedTuple):
    """A model specification: the link function and the terms to use (all by default)."""

    link: str
    terms: Sequence[str] | None = None


DEFAULT_SPECS = {link: ModelSpec(link) for link in LINKS}


class _SampleStats(NamedTuple):
    """Row counts, and the centres and scales that normalise every term to [-1, 1].

    `numbers` maps each numeric term to its column index. `categories` maps each categorical column
    index to an array of term indices, indexed by category code.
    """

    n: int
    n_positive: int
    centres: np.ndarray
    scales: np.ndarray
    numbers: dict[int, int]
    categories: dict[int, np.ndarray]

    def signed_rows(self, block: np.ndarray) -> SignedRows:
        """Scale a block whose intercept column holds the label, and negate rows with label 0."""
        terms = list(self.numbers)
        columns = list(self.numbers.values())
        rows = (block[:, columns] - self.centres[terms]) / self.scales[terms]
        rows[:, 0] = 1.0
        rows *= 2 * block[:, :1] - 1
        levels = [
            by_code[block[:, i].astype(int)] for i, by_code in self.categories.items()
        ]
        return SignedRows(len(self.centres), rows, terms, levels)


class _ModelState(NamedTuple):
    """The state of a model being fitted. Terms are given by index, with the intercept at 0."""

    link: str
    asked: list[int]
    used: list[int]
    search: newton.NewtonSolver


def fit_models(
    df: DataFrame,
    label: str,
    terms: Terms,
    specs: Mapping[str, ModelSpec] = DEFAULT_SPECS,
) -> dict[str, FitResult]:
    """Fit each model, with an intercept, on the rows whose label is 0 or 1. `df` is read once.

    Redundant terms, separation and failure to converge are logged and recorded, not raised.
    """
    unknown_links = {spec.link for spec in specs.values()} - set(LINKS)
    if unknown_links:
        raise ValueError(
            f"unknown links {sorted(unknown_links)}; choose from {list(LINKS)}"
        )
    term_exprs = {
        **add_intercept(terms),
        INTERCEPT: label_as_numeric(df, label).cast("byte"),
    }
    names = list(term_exprs)
    indexed_specs = [
        (link, [0, *map(names.index, terms if spec_terms is None else spec_terms)])
        for link, spec_terms in specs.values()
    ]
    layout = TermLayout.of(term_exprs)
    columns = (expr.alias(f"x{i}") for i, expr in enumerate(layout.sources))

    with cached(packed(labelled_rows(df, label).select(*columns))) as blocks_df:
        stats = _compute_sample_stats(blocks_df, names, layout)
        active_models = models = _start(blocks_df, stats, indexed_specs)
        while active_models:
            _run_newton_step(blocks_df, stats, active_models)
            active_models = [
                model for model in active_models if not model.search.finished
            ]

    fits = {
        name: _build_fit_result(model, stats, names)
        for name, model in zip(specs, models)
    }
    for name, fit in fits.items():
        for problem in fit.problems:
            log.warning("%s model of %s: %s", name, label, problem)
    return fits


def _compute_sample_stats(
    blocks_df: DataFrame, names: list[str], layout: TermLayout
) -> _SampleStats:
    shape = (4, len(layout.sources))

    def summarise(partition: Iterator[np.ndarray]) -> np.ndarray:
        summary = np.zeros(shape)
        summary[2:] = -np.inf
        for block in partition:
            summary[0] += len(block)
            summary[1] += block.sum(axis=0)
            summary[2:] = np.maximum(
                summary[2:], [block.max(axis=0), -block.min(axis=0)]
            )
        return summary

    combined = combine_partitions(blocks_df, summarise, shape)
    n = int(combined.sums[0, 0])
    totals = combined.sums[1]
    maxima = combined.maxima[2]
    minima = -combined.maxima[3]
    invalid = [
        name
        for name, total in zip(names, totals[layout.source])
        if not np.isfinite(total)
    ]
    if invalid:
        raise ValueError(f"terms with gaps or infinite values: {invalid}")

    centres = totals / max(n, 1)
    scales = np.where(
        minima < maxima, np.maximum(maxima - centres, centres - minima), 1.0
    )
    # A constant term must centre to exactly 0, regardless of rounding error in its mean.
    centres = np.where(minima == maxima, minima, centres)
    centres[0], scales[0] = 0.0, 1.0

    numeric, categorical = {}, {}
    for source in range(len(layout.sources)):
        terms = layout.terms_by_code(source)
        if 0 in terms:
            numeric |= {
                term: source
                for term, index in enumerate(layout.source)
                if index == source
            }
        else:
            codes = range(int(max(maxima[source], 0)) + 1)
            categorical[source] = np.array(
                [terms.get(code, len(names)) for code in codes]
            )
            centres[source], scales[source] = 0.0, 1.0
    term_scaling = centres[layout.source], scales[layout.source]
    return _SampleStats(n, int(totals[0]), *term_scaling, numeric, categorical)


def _start(
    blocks_df: DataFrame, stats: _SampleStats, specs: list[tuple[str, list[int]]]
) -> list[_ModelState]:
    """Find each model's redundant terms and initial coefficients in one scan.

    The warm start is the information-weighted average of approximate per-partition fits (Lin and
    Xi, 2011). It only reduces the number of iterations: every later step, and therefore the result,
    uses every row.
    """
    width = len(stats.centres)
    shape = (len(specs) + 1, width, width + 1)
    warm_specs = [
        (i, *spec) for i, spec in enumerate(specs) if len(spec[1]) <= WARM_START_TERMS
    ]

    def summarise(partition: Iterator[np.ndarray]) -> np.ndarray:
        summary = np.zeros(shape)
        for rows in map(stats.signed_rows, partition):
            summary[-1, :, :width] += rows.products(np.ones(len(rows.numbers)))
            for i, link, terms in warm_specs:
                newton.update_warm_start(
                    link, rows, terms, summary[i, : len(terms), : len(terms) + 1]
                )
        return summary

    *warm_start_sums, gram_matrix = sum_partitions(blocks_df, summarise, shape)
    models = []
    for sums, (link, terms) in zip(warm_start_sums, specs):
        used_terms = newton.find_independent_terms(gram_matrix, terms)
        indices = np.flatnonzero(np.isin(terms, used_terms))
        initial = newton.pool_estimates(
            sums[np.ix_(indices, indices)], sums[indices, len(terms)]
        )
        models.append(
            _ModelState(link, terms, used_terms, newton.NewtonSolver(initial))
        )
    return models


def _run_newton_step(
    blocks_df: DataFrame, stats: _SampleStats, models: list[_ModelState]
) -> None:
    """Advance every model by one Newton step from its trial coefficients, in one scan."""
    size = len(stats.centres) + 1
    shape = (len(models), size, size)
    slices = [
        np.s_[i, : len(m.used) + 1, : len(m.used) + 1] for i, m in enumerate(models)
    ]
    trials = [(model.link, model.used, model.search.trial) for model in models]

    def summarise(partition: Iterator[np.ndarray]) -> np.ndarray:
        summary = np.zeros(shape)
        for rows in map(stats.signed_rows, partition):
            for model_slice, (link, used_terms, coefs) in zip(slices, trials):
                summary[model_slice] += newton.compute_likelihood_sums(
                    link, rows, used_terms, coefs
                )
        return summary

    sums = sum_partitions(blocks_df, summarise, shape)
    for model, model_slice in zip(models, slices):
        model.search.advance(sums[model_slice])


def _build_fit_result(
    model: _ModelState, stats: _SampleStats, all_names: list[str]
) -> FitResult:
    """Build the fit result, converting estimates and standard errors to the original scale."""
    solver = model.search
    names = [all_names[i] for i in model.used]
    centres = stats.centres[model.used]
    scales = stats.scales[model.used]
    unscale = np.diag(1 / scales)
    unscale[0] -= centres / scales

    estimates = unscale @ (solver.trial if solver.settled else solver.accepted)
    variances, previous_variances = (
        np.diag(unscale @ covariance @ unscale.T)
        for covariance in (solver.covariance, solver.earlier_covariance)
    )
    # Variances stabilise at a finite maximum. Under separation each step multiplies them by e.
    is_stable = np.isclose(variances, previous_variances, rtol=0.5, atol=0)
    diverging = [
        name for name, ok in zip(names, is_stable) if solver.levelled_off and not ok
    ]
    return FitResult(
        link=model.link,
        n=stats.n,
        n_positive=stats.n_positive,
        estimates=dict(zip(names, estimates.tolist())),
        std_errors={
            name: float(v**0.5) if v > 0 else None for name, v in zip(names, variances)
        },
        log_likelihood=float(solver.log_likelihood),
        iterations=solver.iterations,
        converged=stats.n > 0
        and (solver.settled or solver.levelled_off)
        and not diverging,
        redundant=[all_names[i] for i in model.asked if i not in model.used],
        diverging=diverging,
    )
