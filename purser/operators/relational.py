"""Projections, filters, sorts and unions that validate column names and treat NaN as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from purser.functions.columns import (
    all_present,
    column,
    prevent_inlining,
    is_present,
    observed,
    require_columns,
    get_column_type,
)

NUMERIC, CATEGORICAL = "numeric", "categorical"


def get_column_kind(df: DataFrame, name: str) -> str:
    """Return `numeric` for numeric columns and `categorical` for all others, including booleans."""
    return (
        NUMERIC if isinstance(get_column_type(df, name), NumericType) else CATEGORICAL
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike `DataFrame.drop`, raise an error if one does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order."""
    require_columns(df, names)
    return df.select(*map(column, names))


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return select_columns(df, [name for name in names if name in df.columns])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select either the `numeric` or the `categorical` columns."""
    if kind not in (NUMERIC, CATEGORICAL):
        raise ValueError(f"kind must be {NUMERIC!r} or {CATEGORICAL!r}, not {kind!r}")
    return select_columns(
        df, [name for name in df.columns if get_column_kind(df, name) == kind]
    )


def normalise_column_case(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns that match `names` case-insensitively to use the casing in `names`."""
    canonical_names = {name.lower(): name for name in names}
    renamed_df = df.toDF(
        *(canonical_names.get(name.lower(), name) for name in df.columns)
    )
    require_columns(renamed_df, names)
    return renamed_df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. NaN becomes null rather than the string `NaN`."""
    return df.withColumns(
        {name: observed(df, name).cast(dtype) for name, dtype in types.items()}
    )


def filter_range(
    df: DataFrame, name: str, lowest: float | None = None, highest: float | None = None
) -> DataFrame:
    """Keep rows whose value is within the inclusive bounds. Missing values are excluded."""
    in_range = is_present(df, name)
    if lowest is not None:
        in_range &= column(name) >= lowest
    if highest is not None:
        in_range &= column(name) <= highest
    return df.filter(in_range)


def filter_equals(df: DataFrame, name: str, *values: Any) -> DataFrame:
    """Keep rows where the column equals any of the given values."""
    require_columns(df, [name])
    return df.filter(column(name).isin(*values))


def drop_incomplete(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of the given columns (all columns by default)."""
    return df.filter(all_present(df, df.columns if names is None else names))


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a lazy row-level assertion that raises `message` on failure. Needs no extra scan."""
    passed = prevent_inlining(F.assert_true(condition, message).isNull())
    return df.withColumn("_passed", passed).filter("_passed").drop("_passed")


def update_where(df: DataFrame, condition: Column, name: str, value: Any) -> DataFrame:
    """Set a column to a literal or an expression on rows where the condition is true."""
    return df.withColumn(name, F.when(condition, value).otherwise(observed(df, name)))


def sort_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sort in ascending order, with missing values last."""
    return df.orderBy(*(observed(df, name).asc_nulls_last() for name in names))


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows by `order_by` with a 1-based `position`, avoiding a full sort."""
    sort_cols = [observed(df, name) for name in order_by]
    sort_key = F.struct(*(part for col in sort_cols for part in (col.isNull(), col)))
    keyed_row = F.struct(sort_key.alias("key"), F.struct("*").alias("row"))
    top_df = (
        sort_rows(df, order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
    )
    indexed_df = top_df.select(F.posexplode("rows.row").alias("index", "row"))
    return indexed_df.select((F.col("index") + 1).alias("position"), "row.*")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling absent columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading `label_col` column."""
    return union_all(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )
