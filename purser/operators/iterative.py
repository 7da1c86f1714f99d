"""Iterative imputation: regress each incomplete column on the others until convergence.

A naive implementation needs one scan per regression per round. However, rows with the same
missing-value pattern are imputed by the same affine map, so the cross-products per pattern
determine all of the regressions. A fit therefore takes three scans: means, cross-products, and
the change in imputed values per round. Tables too wide to aggregate by pattern fall back to one
scan per regression.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.columns import all_present, column, prevent_inlining, observed
from purser.functions.ridge import bayesian_ridge
from purser.operators.blocks import combine_partitions, packed
from purser.operators.moments import cross_products_by_missing_pattern
from purser.operators.profile import aggregate_per_column
from purser.operators.relational import cast_columns, assert_rows
from purser.runtime import cached, create_small_df

log = logging.getLogger(__name__)

# Per-pattern cross-products are precomputed and collected only within both of these limits.
MAX_PATTERN_COLUMNS = 24
MAX_PATTERNS = 4096


class RegressionStep(NamedTuple):
    """A fitted regression. Index 0 is the intercept, followed by the mean-centred columns."""

    target: int
    weights: np.ndarray


class ImputedValues(NamedTuple):
    """Summary statistics of one column's imputed values at the end of a round."""

    round_no: int
    column_name: str
    n_filled: int
    mean_filled: float
    std_filled: float


@dataclass(frozen=True)
class IterativeImputer:
    """A fitted sequence of regressions that `transform` applies to training data or new rows."""

    columns: list[str]
    means: np.ndarray
    rounds: list[list[RegressionStep]]
    settled: bool
    history: list[ImputedValues]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_rounds: int = 10,
        tolerance: float = 1e-3,
        every_column: bool = False,
    ) -> IterativeImputer:
        """Fit the imputer, starting from mean imputation.

        Each round regresses the columns in ascending order of missing count. The fit converges
        once every row's total absolute change in a round is below `tolerance` times the largest
        observed magnitude. Entirely missing columns are skipped. With `every_column`, complete
        columns are regressed too, because they may have missing values in new data.
        """
        stats = [
            row
            for row in aggregate_per_column(df, columns, _column_stats).collect()
            if row.mean is not None
        ]
        names = [row.column_name for row in stats]
        means = np.array([row.mean for row in stats])
        if infinite_cols := [
            name for name, mean in zip(names, means) if not np.isfinite(mean)
        ]:
            raise ValueError(
                f"cannot regress on the infinite values in {infinite_cols}"
            )
        n_missing = {target: row.n_gaps for target, row in enumerate(stats, start=1)}
        targets = [
            i
            for i in sorted(n_missing, key=n_missing.get)
            if n_missing[i] or every_column
        ]
        if not targets:
            return cls(names, means, [], True, [])

        deviations = (
            observed(df, row.column_name).cast("double") - row.mean for row in stats
        )
        centred_df = df.select(
            *(x.alias(f"x{i}") for i, x in enumerate(deviations, start=1))
        )
        threshold = tolerance * max(row.magnitude for row in stats)
        rounds, round_sums, converged = _run_rounds(
            centred_df, targets, max_rounds, threshold
        )
        if converged:
            log.info("iterative fills settled in %d rounds", len(rounds))
        else:
            log.warning("iterative fills had not settled after %d rounds", len(rounds))

        history = []
        for round_no, (sums, sum_squares) in enumerate(round_sums, start=1):
            for target, n in filter(itemgetter(1), n_missing.items()):
                centred_mean = sums[target] / n
                std = np.sqrt(max(sum_squares[target] / n - centred_mean**2, 0.0))
                mean = means[target - 1] + centred_mean
                history.append(
                    ImputedValues(
                        round_no, names[target - 1], n, float(mean), float(std)
                    )
                )
        return cls(names, means, rounds, converged, history)

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and impute missing values, keeping observed ones."""
        df = cast_columns(df, dict.fromkeys(self.columns, "double"))
        features = list(zip(count(1), self.columns, self.means.tolist()))
        missing_flags = {f"_gap{i}": column(name).isNull() for i, name, _ in features}
        centred_cols = {
            f"_x{i}": F.coalesce(column(name) - mean, F.lit(0.0))
            for i, name, mean in features
        }
        df = df.withColumns(missing_flags | centred_cols)
        for steps in self.rounds:
            for target, weights in steps:
                terms = (
                    f"{w!r}d * _x{i}" for i, w in enumerate(weights.tolist()) if i and w
                )
                prediction = " + ".join([f"{float(weights[0])!r}d", *terms])
                value = F.expr(f"if(_gap{target}, {prediction}, _x{target})")
                # Keep the optimizer from inlining the whole regression chain into a later filter.
                is_last_step = target == steps[-1].target
                df = df.withColumn(
                    f"_x{target}", prevent_inlining(value) if is_last_step else value
                )
        imputed_cols = {
            name: F.coalesce(column(name), F.col(f"_x{i}") + mean)
            for i, name, mean in features
        }
        return df.withColumns(imputed_cols).drop(*missing_flags, *centred_cols)

    def to_document(self) -> dict[str, Any]:
        """Return the fitted state as a JSON-serialisable dict."""
        rounds = [
            [(target, w.tolist()) for target, w in steps] for steps in self.rounds
        ]
        return vars(self) | {"means": self.means.tolist(), "rounds": rounds}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> IterativeImputer:
        """Restore an imputer from the output of `to_document`."""
        rounds = [
            [RegressionStep(t, np.array(w)) for t, w in steps]
            for steps in document["rounds"]
        ]
        history = [ImputedValues(*entry) for entry in document["history"]]
        means = np.array(document["means"])
        return cls(document["columns"], means, rounds, document["settled"], history)

    def trace(self, spark: SparkSession) -> DataFrame:
        """Return the mean and population stddev of imputed values per round and column."""
        return create_small_df(
            spark,
            self.history,
            "round_no int, column_name string, n_filled bigint, "
            "mean_filled double, std_filled double",
        )


def impute_iterative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit and apply an imputer, asserting that nulls remain only in entirely missing columns."""
    imputer = IterativeImputer.fit(df, columns)
    imputed_df = imputer.transform(cast_columns(df, dict.fromkeys(columns, "double")))
    return assert_rows(
        imputed_df,
        all_present(imputed_df, imputer.columns),
        "a gap remains after imputation",
    )


def _column_stats(_: str, value: Column) -> dict[str, Column]:
    value = value.cast("double")
    return {
        "mean": F.avg(value),
        "magnitude": F.max(F.abs(value)),
        "n_gaps": F.count_if(value.isNull()),
    }


def _run_rounds(
    centred_df: DataFrame, targets: list[int], max_rounds: int, threshold: float
) -> tuple[list[list[RegressionStep]], np.ndarray, bool]:
    """Fit rounds until convergence or `max_rounds`.

    Returns the rounds, the sums and sums of squares of their imputed values, and whether the fit
    converged.
    """
    use_patterns = _has_few_missing_patterns(centred_df, len(targets))
    with ExitStack() as stack:
        if use_patterns:
            get_cross_products = _tabulate_products(centred_df)
        else:
            blocks = stack.enter_context(cached(packed(centred_df)))
            get_cross_products = partial(
                _compute_cross_products, blocks, len(centred_df.columns) + 1
            )

        rounds: list[list[RegressionStep]] = []
        while True:
            rounds.append([])
            for target in targets:
                weights = bayesian_ridge(
                    get_cross_products(_flatten_rounds(rounds), target), target
                )
                rounds[-1].append(RegressionStep(target, weights))
            is_last_round = len(rounds) >= max_rounds
            # Pattern-based rounds need no scan, so run them all and check convergence once.
            if is_last_round or not use_patterns:
                max_changes, sums = _compute_round_stats(centred_df, rounds)
                converged_rounds = np.flatnonzero(max_changes < threshold)
                if converged_rounds.size or is_last_round:
                    n_rounds = (
                        converged_rounds[0] + 1
                        if converged_rounds.size
                        else len(rounds)
                    )
                    return (
                        rounds[:n_rounds],
                        sums[:n_rounds],
                        bool(converged_rounds.size),
                    )


def _has_few_missing_patterns(centred_df: DataFrame, n_incomplete: int) -> bool:
    if len(centred_df.columns) > MAX_PATTERN_COLUMNS:
        return False
    if 2**n_incomplete <= MAX_PATTERNS:
        return True
    return (
        centred_df.select(*map(F.isnull, centred_df.columns)).distinct().count()
        <= MAX_PATTERNS
    )


def _tabulate_products(
    centred_df: DataFrame,
) -> Callable[[list[RegressionStep], int], np.ndarray]:
    """Precompute cross-products per missing-value pattern.

    Returns a function that gives the same result as `_compute_cross_products` without a scan.
    """
    patterns, products = map(
        np.array, zip(*sorted(cross_products_by_missing_pattern(centred_df).collect()))
    )
    width = patterns.shape[1]

    def get_cross_products(steps: list[RegressionStep], target: int) -> np.ndarray:
        # Imputation is linear, so applying it to an identity matrix gives a pattern's affine map.
        has_target = ~patterns[:, target]
        affine_maps = np.tile(np.eye(width), (has_target.sum(), 1))
        _apply_steps(affine_maps, np.repeat(patterns[has_target], width, axis=0), steps)
        affine_maps = affine_maps.reshape(-1, width, width)
        return (
            affine_maps.transpose(0, 2, 1) @ products[has_target] @ affine_maps
        ).sum(axis=0)

    return get_cross_products


def _compute_cross_products(
    blocks: DataFrame, width: int, steps: list[RegressionStep], target: int
) -> np.ndarray:
    """Compute cross-products after applying `steps`, over the rows where `target` is observed."""
    shape = (width, width)

    def aggregate_partition(partition: Iterator[np.ndarray]) -> np.ndarray:
        products = np.zeros(shape)
        for block in partition:
            values, missing_mask = _start(block[~np.isnan(block[:, target - 1])])
            _apply_steps(values, missing_mask, steps)
            products += values.T @ values
        return products

    return combine_partitions(blocks, aggregate_partition, shape).sums


def _compute_round_stats(
    centred_df: DataFrame, rounds: list[list[RegressionStep]]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each round's maximum row change and per-column imputed sums and sums of squares."""
    shape = (len(rounds), 3, len(centred_df.columns) + 1)

    def aggregate_partition(blocks: Iterator[np.ndarray]) -> np.ndarray:
        stats = np.zeros(shape)
        for block in blocks:
            values, missing_mask = _start(block)
            for (max_change, sums, sum_squares), steps in zip(stats, rounds):
                previous = values.copy()
                _apply_steps(values, missing_mask, steps)
                max_change[0] = (
                    np.abs(values - previous).sum(axis=1).max(initial=max_change[0])
                )
                imputed = values * missing_mask
                sums += imputed.sum(axis=0)
                sum_squares += (imputed**2).sum(axis=0)
        return stats

    incomplete_df = centred_df.filter(~all_present(centred_df, centred_df.columns))
    combined = combine_partitions(incomplete_df, aggregate_partition, shape)
    return combined.maxima[:, 0, 0], combined.sums[:, 1:]


def _start(centred_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-imputed block with a leading intercept column, and its missing-value mask."""
    values = np.insert(centred_block, 0, 1.0, axis=1)
    missing_mask = np.isnan(values)
    values[missing_mask] = 0.0
    return values, missing_mask


def _apply_steps(
    values: np.ndarray, missing_mask: np.ndarray, steps: Sequence[RegressionStep]
) -> None:
    for target, weights in steps:
        np.copyto(values[:, target], values @ weights, where=missing_mask[:, target])


def _flatten_rounds(rounds: list[list[RegressionStep]]) -> list[RegressionStep]:
    return [step for steps in rounds for step in steps]
