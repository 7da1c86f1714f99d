"""Encode raw columns as the named numeric terms of a design matrix.

Terms are ordinary column expressions, so encoding a table or a stream is a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegralType

from purser.functions.columns import column, constant_array, observed, get_column_type
from purser.models.terms import Indicator, Terms
from purser.operators.frequencies import count_frequencies, unwrap_typed_value
from purser.operators.impute import medians
from purser.operators.relational import NUMERIC, get_column_kind
from purser.runtime import run_concurrently

INTERCEPT = "const"

Level = str | int | float | bool

_LEVEL_TYPES = {str: "string", int: "bigint", float: "double", bool: "boolean"}


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoding state: medians and modes for imputation, and levels for one-hot encoding."""

    medians: dict[str, float]
    modes: dict[str, Level]
    levels: dict[str, list[Level]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()
    ) -> FeatureEncoder:
        """Fit the encoder on `df`. Numeric columns stay numeric unless listed in `categorical`.

        A column whose values are all missing produces no term.
        """
        numeric_cols = [
            n
            for n in features
            if get_column_kind(df, n) == NUMERIC and n not in categorical
        ]
        categorical_cols = [name for name in features if name not in numeric_cols]
        median_values, level_counts = run_concurrently(
            df.sparkSession,
            lambda: medians(df, numeric_cols),
            lambda: _count_levels(df, categorical_cols),
        )
        return cls(
            median_values,
            {
                name: max(levels, key=levels.get)
                for name, levels in level_counts.items()
            },
            {name: list(levels)[1:] for name, levels in level_counts.items()},
        )

    @property
    def features(self) -> list[str]:
        """The input columns that the terms are derived from."""
        return [*self.medians, *self.modes]

    def terms(self, df: DataFrame) -> Terms:
        """Return imputed numeric terms, then indicators of the imputed categories; no intercept."""
        terms = [
            (name, F.coalesce(observed(df, name).cast("double"), F.lit(median)))
            for name, median in self.medians.items()
        ]
        for name, mode in self.modes.items():
            imputed = F.coalesce(_category_column(df, name), F.lit(mode))
            terms += _build_indicators(name, imputed, self.levels[name])
        return _terms_by_name(terms)


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[Level]]:
    """Return each column's sorted levels, dropping the first as the reference level."""
    return {
        name: list(levels)[1:] for name, levels in _count_levels(df, columns).items()
    }


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[Level]]) -> Terms:
    """Build indicators named `<column>_<level>`. Missing and unlisted values encode as all zeros."""
    return _terms_by_name(
        term
        for name, values in levels.items()
        for term in _build_indicators(name, _category_column(df, name), values)
    )


def add_intercept(terms: Terms) -> Terms:
    """Prepend an intercept term, even if another term is already constant."""
    return _terms_by_name([(INTERCEPT, F.lit(1.0)), *terms.items()])


def _category_column(df: DataFrame, name: str) -> Column:
    """Return the column, cast to string if its type is not JSON-serializable (e.g. dates)."""
    is_primitive = isinstance(
        get_column_type(df, name), (IntegralType, FloatType, DoubleType, BooleanType)
    )
    return observed(df, name) if is_primitive else column(name).cast("string")


def _count_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[Level, int]]:
    """Count rows per level in ascending level order, omitting columns that have no levels."""
    if not columns:
        return {}
    categorical_df = df.select(
        *(_category_column(df, name).alias(name) for name in columns)
    )
    counts: dict[str, dict[Level, int]] = {name: {} for name in columns}
    for row in count_frequencies(categorical_df, columns).collect():
        counts[row.column_name][unwrap_typed_value(row.typed)] = row.n
    return {
        name: dict(sorted(levels.items())) for name, levels in counts.items() if levels
    }


def _build_indicators(
    name: str, value: Column, levels: Sequence[Level]
) -> list[tuple[str, Indicator]]:
    def format_level(level: Level) -> str:
        return str(level).lower() if isinstance(level, bool) else str(level)

    if not levels:
        return []
    codes = F.array_position(
        constant_array(levels, _LEVEL_TYPES[type(levels[0])]), value
    )
    codes = F.coalesce(codes, F.lit(0)).cast("int")
    return [
        (f"{name}_{format_level(level)}", Indicator(codes, i))
        for i, level in enumerate(levels, 1)
    ]


def _terms_by_name(terms: Iterable[tuple[str, Column | Indicator]]) -> Terms:
    by_name: Terms = {}
    for name, term in terms:
        if name in by_name:
            raise ValueError(f"two terms would be called {name!r}; rename a column")
        by_name[name] = term
    return by_name
