"""Impute missing values with medians and modes.

Fitting and filling are separate steps, so values fitted on one DataFrame can be applied to another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import column, observed
from purser.operators.frequencies import get_modes, count_frequencies
from purser.operators.joins import Lookup
from purser.operators.quantiles import group_quantile, compute_quantiles
from purser.operators.relational import cast_columns
from purser.runtime import run_concurrently


def medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float]:
    """Return the interpolated median of each column, omitting columns with no values."""
    quantiles = compute_quantiles(df, columns, [0.5], rank_error)
    return {name: values[0] for name, (count, values) in quantiles.items() if count}


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the mode of each column that has values; the smallest value breaks ties."""
    return get_modes(count_frequencies(df, columns)) if columns else {}


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace missing values in each named column with its fill value."""
    return df.withColumns(
        {
            name: F.coalesce(observed(df, name), F.lit(fill))
            for name, fill in fill_values.items()
        }
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute numeric columns with their medians, casting to double as medians can be fractional."""
    cast_df = cast_columns(df, dict.fromkeys(columns, "double"))
    return fill_missing(cast_df, medians(df, columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute categorical columns with their modes."""
    return fill_missing(df, modes(df, columns))


def impute_group_median(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Impute a column with the median of the row's group, falling back to the overall median.

    `<name>_source` records where each value came from: `observed`, `group` or `overall`.
    """
    median_lookup, overall_median = run_concurrently(
        df.sparkSession,
        lambda: Lookup.of(group_quantile(df, name, keys, 0.5).toDF(*keys, "_median")),
        lambda: medians(df, [name]).get(name),
    )
    value = observed(df, name).cast("double")
    group_median = F.col("_median")
    source = (
        F.when(value.isNotNull(), "observed")
        .when(group_median.isNotNull(), "group")
        .otherwise("overall")
    )
    updates = {
        name: F.coalesce(value, group_median, F.lit(overall_median)),
        f"{name}_source": source,
    }
    return (
        median_lookup.join(df, {key: column(key) for key in keys})
        .withColumns(updates)
        .drop("_median")
    )
