"""Value frequencies. Any number of columns share one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from purser.functions.columns import column, is_present, observed, get_column_type
from purser.operators.ranking import number_rows
from purser.operators.skew import hash_bucket, find_heavy_buckets
from purser.runtime import checkpoint


def by_level(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Group by each of the columns separately, excluding missing values.

    Returns `column_name`, `value` as a string, `typed`, the `also_by` columns and the aggregates.
    `typed` is a struct holding the value in its original type, so it sorts naturally; extract it
    with `unwrap_typed_value`. Unlike grouping sets, the grouping key has one field per data type
    rather than per column, so wide tables stay cheap.
    """
    types = [get_column_type(df, name) for name in columns]
    fields = {
        data_type: f"_slot{i}" for i, data_type in enumerate(dict.fromkeys(types))
    }
    typed_nulls = {data_type: F.lit(None).cast(data_type) for data_type in fields}
    stack_args = []
    for index, (name, data_type) in enumerate(zip(columns, types)):
        stack_args += [
            F.lit(index),
            *{**typed_nulls, data_type: observed(df, name)}.values(),
        ]

    keys = ["_index", *fields.values()]
    stacked_df = df.select("*", F.stack(F.lit(len(columns)), *stack_args).alias(*keys))
    non_null_df = stacked_df.dropna("all", subset=keys[1:])
    grouped_df = non_null_df.groupBy(*keys, *map(column, also_by)).agg(*aggregates)
    return grouped_df.select(
        F.get(F.lit(list(columns)), "_index").alias("column_name"),
        F.coalesce(*(F.col(field).cast("string") for field in fields.values())).alias(
            "value"
        ),
        F.struct(*fields.values()).alias("typed"),
        *map(column, grouped_df.columns[len(keys) :]),
    )


def unwrap_typed_value(typed: Row) -> Any:
    """Extract the Python value from a collected `typed` struct."""
    return next(value for value in typed if value is not None)


def count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` for every value of every column, in the schema of `by_level`."""
    return by_level(df, columns, F.count("*").alias("n"))


def get_modes(counts_df: DataFrame) -> dict[str, Any]:
    """Return each column's mode from `count_frequencies` output; the smallest value breaks ties."""
    mode = F.min(F.struct(-F.col("n"), "typed"))["typed"]
    rows = counts_df.groupBy("column_name").agg(mode).collect()
    return {name: unwrap_typed_value(typed) for name, typed in rows}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count `n` and `position` within its column, by descending frequency."""
    order = [F.col("column_name"), F.desc("n"), F.col("typed")]
    ranked_df = number_rows(
        count_frequencies(df, columns), order, {"position": ["column_name"]}, start=1
    )
    return ranked_df.drop("typed")


def category_counts(df: DataFrame, name: str, key: str) -> DataFrame:
    """Return each category's count `n`, `first_id` and `position` in order of first appearance."""
    grouped = df.filter(is_present(df, name)).groupBy(column(name))
    counts_df = grouped.agg(
        F.count("*").alias("n"), F.min(column(key)).alias("first_id")
    )
    return number_rows(counts_df, [F.col("first_id")], {"position": []}, start=1)


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-missing values of a column."""
    return df.filter(is_present(df, name)).select(column(name)).distinct()


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the values that make up at least `min_share` of their column, with exact counts `n`.

    The first scan finds the few hash buckets that could contain such a heavy hitter. The second
    counts only the values in those buckets, so nearly all of the long tail is never shuffled.
    """
    string_values = F.array(*(observed(df, name).cast("string") for name in columns))
    stacked_df = df.select(F.posexplode(string_values).alias("index", "value")).dropna()
    stacked_df = stacked_df.withColumn(
        "_bucket", hash_bucket([F.col("value")], min_share)
    )
    buckets_df = F.broadcast(
        checkpoint(find_heavy_buckets(stacked_df, min_share, by=["index"]))
    )
    counts_df = (
        stacked_df.join(buckets_df, ["index", "_bucket"])
        .groupBy("index", "value", "_total")
        .count()
    )
    name = F.get(F.lit(list(columns)), "index").alias("column_name")
    n = F.col("count")
    return counts_df.filter(n / F.col("_total") >= min_share).select(
        name, "value", n.alias("n")
    )
