"""Column helpers and the library's definition of a missing value: null, or NaN in a float column."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `df`."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"missing columns {missing_cols}; the table has {df.columns}")


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the column's data type from the schema."""
    require_columns(df, [name])
    return df.schema[name].dataType


def is_floating_point(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type."""
    return isinstance(get_column_type(df, name), (FloatType, DoubleType))


def observed(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, since Spark treats NaN as the largest number."""
    return (
        F.nanvl(column(name), F.lit(None))
        if is_floating_point(df, name)
        else column(name)
    )


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and positive or negative infinity with null."""
    value = column(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def is_present(df: DataFrame, name: str) -> Column:
    """Return a predicate for non-missing values, in a form that supports predicate pushdown."""
    value = column(name)
    return (
        value.isNotNull() & ~F.isnan(value)
        if is_floating_point(df, name)
        else value.isNotNull()
    )


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate for rows with no missing value in any of the given columns."""
    return all_of(is_present(df, name) for name in names)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return tree_reduce(operator.and_, [F.lit(True), *conditions])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return tree_reduce(operator.or_, [F.lit(False), *conditions])


def tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree, so the expression stays shallow even over thousands of columns."""
    mid = len(exprs) // 2
    return (
        combine(tree_reduce(combine, exprs[:mid]), tree_reduce(combine, exprs[mid:]))
        if mid
        else exprs[0]
    )


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array column from one JSON literal, which is cheap even for thousands of values."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = {
        name: observed(df, name) for name in df.columns if is_floating_point(df, name)
    }
    return df.withColumns(float_cols) if float_cols else df


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters that use it.

    Spark pushes filters through projections by substitution, but not through a generator.
    """
    return F.explode(F.array(expr))
