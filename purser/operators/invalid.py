"""Replace invalid values, repair them with group means, or flag values above a threshold."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import any_of, column, observed
from purser.operators.joins import Lookup
from purser.operators.summaries import group_mean_where


def replace_invalid(
    df: DataFrame, name: str, is_valid: Callable[[Column], Column], fill: Any = None
) -> DataFrame:
    """Replace values that fail `is_valid` with `fill`, flagging them in `<name>_replaced`."""
    value = observed(df, name)
    is_invalid = F.coalesce(~is_valid(value), F.lit(False))
    return df.withColumns(
        {
            name: F.when(is_invalid, fill).otherwise(value),
            f"{name}_replaced": is_invalid,
        }
    )


def fit_valid_means(df: DataFrame, name: str, keys: Sequence[str]) -> Lookup:
    """Compute the per-group mean of a column's non-negative values, omitting groups with none."""
    return Lookup.of(group_mean_where(df, observed(df, name) >= 0, keys, name))


def repair_by_group_mean(
    df: DataFrame, name: str, keys: Sequence[str], means: Lookup | None = None
) -> DataFrame:
    """Replace negative values with their group's valid mean, flagging them in `<name>_repaired`.

    A value stays negative if its group has no valid values or its group key is missing. Pass
    `means` to reuse the result of `fit_valid_means` on another DataFrame.
    """
    means = means or fit_valid_means(df, name, keys)
    mean_lookup = Lookup(means.table.toDF(*keys, "_mean"), means.size_bytes)
    value, mean = observed(df, name), F.col("_mean")
    is_repaired = F.coalesce((value < 0) & mean.isNotNull(), F.lit(False))
    updates = {
        name: F.when(is_repaired, mean).otherwise(value),
        f"{name}_repaired": is_repaired,
    }
    return (
        mean_lookup.join(df, {key: column(key) for key in keys})
        .withColumns(updates)
        .drop("_mean")
    )


def flag_thresholds(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add a `high_<name>` flag for values above their threshold, and an overall `any_flag`.

    Missing values are not flagged.
    """
    flags = {
        f"high_{name}": F.coalesce(observed(df, name) > threshold, F.lit(False))
        for name, threshold in thresholds.items()
    }
    return df.withColumns({**flags, "any_flag": any_of(flags.values())})
