"""Table profiling: shape, missing values, summary statistics and column screening."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from purser.functions.columns import all_present, observed, get_column_type
from purser.functions.numeric import percentage
from purser.operators.frequencies import by_level, count_frequencies
from purser.operators.quantiles import QUARTILES, compute_quantiles
from purser.operators.relational import get_column_kind
from purser.runtime import create_small_df, run_concurrently

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_PARTITIONS = 100


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str, Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute `build_aggs(name, value)` in a single scan, returning one row per `column_name`."""

    def build_struct(name: str) -> Column:
        fields = {"column_name": F.lit(name), **build_aggs(name, observed(df, name))}
        return F.struct(*(value.alias(label) for label, value in fields.items()))

    return df.agg(F.array(*map(build_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type, kind and non-null count, with the table's shape."""
    shape = {"n_rows": F.count("*"), "n_columns": F.lit(len(df.columns))}

    def build_aggs(name: str, value: Column) -> dict[str, Column]:
        return {
            "position": F.lit(df.columns.index(name)),
            "data_type": F.lit(get_column_type(df, name).simpleString()),
            "kind": F.lit(get_column_kind(df, name)),
            "non_null": F.count(value),
            **shape,
        }

    return aggregate_per_column(df, df.columns, build_aggs)


def describe(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and quartiles of numeric columns.

    Quartiles are exact by default; `rank_error` is the allowed rank error as a fraction of the count.
    """

    def build_aggs(_: str, value: Column) -> dict[str, Column]:
        value = value.cast("double")
        return {
            "mean": F.avg(value),
            "std": F.std(value),
            "min": F.min(value),
            "max": F.max(value),
        }

    quartiles, stats = run_concurrently(
        df.sparkSession,
        lambda: compute_quantiles(df, columns, QUARTILES, rank_error),
        lambda: aggregate_per_column(df, columns, build_aggs).collect(),
    )
    return create_small_df(
        df.sparkSession,
        [
            (
                name,
                quartiles[name].count,
                mean,
                std,
                min_value,
                *quartiles[name].values,
                max_value,
            )
            for name, mean, std, min_value, max_value in stats
        ],
        "column_name string, n bigint, mean double, std double, min_value double, q1 double, "
        "median double, q3 double, max_value double",
    )


def missing_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    n_rows = F.count("*")

    def build_aggs(_: str, value: Column) -> dict[str, Column]:
        n_missing = n_rows - F.count(value)
        return {"n_missing": n_missing, "missing_pct": percentage(n_missing, n_rows)}

    return aggregate_per_column(df, columns or df.columns, build_aggs)


def missing_by_group(df: DataFrame, name: str, group_cols: Sequence[str]) -> DataFrame:
    """Count a column's missing values for each value of each grouping column.

    Useful for checking whether values are missing at random.
    """
    n_rows = F.count("*")
    n_missing = F.count_if(observed(df, name).isNull())
    rates_df = by_level(
        df,
        group_cols,
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        percentage(n_missing, n_rows).alias("missing_pct"),
    )
    renames = {"column_name": "group_column", "value": "group_value"}
    return rates_df.drop("typed").withColumnsRenamed(renames)


def complete_case_loss(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the data lost by dropping rows missing any of `columns`."""
    n_rows = F.count("*")
    n_complete = F.count_if(all_present(df, columns))
    return df.agg(
        n_rows.alias("n_rows"),
        n_complete.alias("n_complete"),
        percentage(n_complete, n_rows).alias("kept_pct"),
        percentage(n_rows - n_complete, n_rows).alias("lost_pct"),
        (n_complete < n_rows).alias("has_missing"),
    )


def has_missing(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether any of the columns has a missing value."""
    return df.filter(~all_present(df, columns)).count() > 0


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact `n_present` and approximate `n_distinct` from a single scan."""

    def build_sketch(name: str) -> Column:
        value = observed(df, name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(F.lit(name), F.count(value), sketch)

    # Merging in two stages keeps one task from receiving the sketches of every partition.
    grouped = df.withColumn(
        "_part", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    ).groupBy("_part")
    sketches_df = grouped.agg(
        F.array(*map(build_sketch, df.columns)).alias("all")
    ).select(F.inline("all"))
    placeholders = [(name, 0, None) for name in df.columns]
    placeholders_df = create_small_df(
        df.sparkSession, placeholders, "column_name string, n bigint, sketch binary"
    )
    n_present = F.sum("n")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch", True))
    return (
        placeholders_df.union(sketches_df)
        .groupBy("column_name")
        .agg(
            n_present.alias("n_present"),
            F.least(estimate, n_present).alias("n_distinct"),
        )
    )


def screen_columns(df: DataFrame, max_missing: float = 0.7) -> DataFrame:
    """Flag constant, identifier-like and sparse columns, and mark the others as `keep`.

    A string or integer column is identifier-like when its distinct count exceeds half of its
    non-null count.
    """
    n_rows = df.count()
    placeholders_df = create_small_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n bigint",
    )
    counts_df = (
        count_frequencies(df, df.columns)
        .select("column_name", "n")
        .union(placeholders_df)
    )
    discrete_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (StringType, IntegralType))
    ]

    n_present = F.sum("n")
    n_distinct = F.count_if(F.col("n") > 0)
    is_constant = n_distinct <= 1
    is_identifier = (
        F.col("column_name").isin(discrete_cols)
        & ~is_constant
        & (n_distinct * 2 > n_present)
    )
    is_sparse = (n_rows - n_present) / max(n_rows, 1) > max_missing
    return counts_df.groupBy("column_name").agg(
        n_present.alias("n_present"),
        n_distinct.alias("n_distinct"),
        is_constant.alias("is_constant"),
        is_identifier.alias("is_identifier"),
        is_sparse.alias("is_sparse"),
        (~(is_constant | is_identifier | is_sparse)).alias("keep"),
    )
