"""Select the label and feature columns of a table. Column name matching is case-insensitive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from purser.functions.columns import observed

# If fewer preferred features than this are present, fall back to all usable columns.
MIN_PREFERRED_FEATURES = 3


class Target(NamedTuple):
    """The label column and why it was selected: `preferred`, `first_binary` or `none` (no name)."""

    name: str | None
    reason: str


class FeatureSelection(NamedTuple):
    """The feature columns and the rule that selected them: `preferred` or `fallback`."""

    names: list[str]
    rule: str


def label_as_numeric(df: DataFrame, name: str) -> Column:
    """Cast a label column to double, with booleans as 0 and 1."""
    return observed(df, name).try_cast("double")


def labelled_rows(df: DataFrame, name: str) -> DataFrame:
    """Filter to the rows whose label is 0 or 1."""
    return df.filter(label_as_numeric(df, name).isin(0, 1))


def detect_binary_target(df: DataFrame, preferred: str | None = None) -> Target:
    """Return the preferred column if present, else the first non-empty binary (0/1) column."""
    for name in _resolve_existing_columns(df, [preferred] if preferred else []):
        return Target(name, "preferred")
    candidates = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    ]
    if candidates:
        checks_df = df.agg(
            *(F.bool_and(label_as_numeric(df, name).isin(0, 1)) for name in candidates)
        )
        for name, is_binary in zip(candidates, checks_df.first()):
            if is_binary:
                return Target(name, "first_binary")
    return Target(None, "none")


def describe_target(df: DataFrame, target: Target) -> DataFrame:
    """Return one row with the target and its positive, negative and missing counts.

    The counts are null if there is no target.
    """
    metadata = F.lit(target.name).cast("string").alias("target"), F.lit(
        target.reason
    ).alias("reason")
    aliases = ("n_positive", "n_negative", "n_missing")
    if target.name is None:
        null_counts = (F.lit(None).cast("long").alias(alias) for alias in aliases)
        return df.sparkSession.range(1, numPartitions=1).select(*metadata, *null_counts)
    value = label_as_numeric(df, target.name)
    conditions = (value == 1, value == 0, observed(df, target.name).isNull())
    return df.agg(
        *metadata,
        *(F.count_if(cond).alias(alias) for cond, alias in zip(conditions, aliases)),
    )


def select_features(
    df: DataFrame,
    label: str | None,
    preferred: Sequence[str],
    identifiers: Sequence[str],
) -> FeatureSelection:
    """Select the preferred features if enough exist, else all but the label and identifiers."""
    selected = [
        name for name in _resolve_existing_columns(df, preferred) if name != label
    ]
    if len(selected) >= MIN_PREFERRED_FEATURES:
        return FeatureSelection(selected, "preferred")
    excluded = {label, *_resolve_existing_columns(df, identifiers)}
    return FeatureSelection(
        [name for name in df.columns if name not in excluded], "fallback"
    )


def _resolve_existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    by_lowercase = {name.lower(): name for name in df.columns}
    return [
        by_lowercase[name.lower()] for name in names if name.lower() in by_lowercase
    ]
