"""Outlier handling: detection with Tukey's fences, winsorization and log transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import any_of, column, observed
from purser.functions.numeric import clip
from purser.operators.profile import aggregate_per_column
from purser.operators.quantiles import compute_quantiles

# Fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """A column's quartiles and Tukey's fences; all None if it has no observed values."""

    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def around(cls, q1: float | None, q3: float | None) -> Fences:
        """Compute the fences from the first and third quartiles."""
        if q1 is None or q3 is None:
            return cls(None, None, None, None)
        margin = IQR_MULTIPLIER * (q3 - q1)
        return cls(q1, q3, q1 - margin, q3 + margin)

    def exceeded_by(self, value: Column) -> Column:
        """Return a condition that is true when `value` is strictly outside the fences."""
        return (value < self.lower_fence) | (value > self.upper_fence)

    def literals(self) -> dict[str, Column]:
        """Return the quartiles and fences as literal columns, keyed by field name."""
        return {
            name: F.lit(value).cast("double") for name, value in self._asdict().items()
        }


def fit_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, Fences]:
    """Compute each column's fences, using exact quartiles unless `rank_error` is positive."""
    quartiles_by_col = compute_quantiles(df, columns, [0.25, 0.75], rank_error)
    return {
        name: Fences.around(*quartiles.values)
        for name, quartiles in quartiles_by_col.items()
    }


def winsorize(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip values to the given fences. No rows are dropped and missing values stay missing."""
    return df.withColumns(
        {
            name: clip(
                observed(df, name).cast("double"),
                bounds.lower_fence,
                bounds.upper_fence,
            )
            for name, bounds in fences.items()
        }
    )


def winsorize_iqr(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip each column to the fences fitted on `df`."""
    return winsorize(df, fit_fences(df, columns))


def iqr_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's quartiles, fences, and counts of low and high outliers."""
    fences = fit_fences(df, columns)

    def build_aggs(name: str, value: Column) -> dict[str, Column]:
        return {
            **fences[name].literals(),
            "n_below": F.count_if(value < fences[name].lower_fence),
            "n_above": F.count_if(value > fences[name].upper_fence),
        }

    return aggregate_per_column(df, columns, build_aggs)


def find_outliers(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return one row per outlier with its `key`, `column_name`, `value`, `side` and `fence`."""
    fences = fit_fences(df, columns)

    def build_outlier_struct(name: str) -> Column:
        value = observed(df, name).cast("double")
        bounds = fences[name]
        is_low = value < bounds.lower_fence
        details = F.struct(
            F.lit(name).alias("column_name"),
            value.alias("value"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, bounds.lower_fence)
            .otherwise(bounds.upper_fence)
            .cast("double")
            .alias("fence"),
        )
        return F.when(bounds.exceeded_by(value), details)

    # Filter on the raw columns for predicate pushdown; NaN passes this filter and is dropped below.
    candidates_df = df.filter(
        any_of(fences[name].exceeded_by(column(name)) for name in columns)
    )
    outliers_df = candidates_df.select(
        column(key), F.inline(F.array(*map(build_outlier_struct, columns)))
    )
    return outliers_df.filter(F.col("side").isNotNull())


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `log_<name>`, the natural logarithm of 1 + value; null for values of -1 or less."""
    return df.withColumns(
        {f"log_{name}": F.log1p(observed(df, name)) for name in columns}
    )
