"""Count, drop and number duplicate rows.

Missing values compare equal to each other, numbers compare by value and strings compare exactly.

Every operator aggregates before it shuffles, so a row with billions of duplicates causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import column, observed, require_columns
from purser.runtime import repartition_across_cores, staged

# `number_duplicates` explodes the copies of a row in chunks of at most this size.
COPIES_PER_RUN = 100_000


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `n_rows`, `n_distinct` and `n_duplicates` over the given columns."""
    counts_df = df.groupBy(*_keys(df, columns)).agg(F.count("*").alias("_copies"))
    n_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    n_distinct = F.count("*")
    return counts_df.agg(
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct"),
        (n_rows - n_distinct).alias("n_duplicates"),
    )


def drop_duplicates(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Deduplicate on `columns`, keeping the row with the smallest `key`, and add `n_copies`."""
    require_columns(df, [key])
    order_key = column(key)
    other_columns = [name for name in df.columns if name not in (key, *columns)]
    group_keys = _keys(df, columns)
    # Aggregating strings makes Spark sort each partition; a leading hash resolves most comparisons.
    deduplicated_df = df.groupBy(F.hash(*group_keys), *group_keys).agg(
        F.min(order_key).alias(key),
        *(F.min_by(column(name), order_key).alias(name) for name in other_columns),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.select(*map(column, df.columns), "n_copies")


def number_duplicates(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """Number the duplicates of each row from 0, independently of partitioning and row order."""
    counts_df = staged(
        df.groupBy(*_keys(df, df.columns)).agg(F.count("*").alias("_copies"))
    )
    last_index = F.col("_copies") - 1
    is_skewed = F.col("_copies") > COPIES_PER_RUN
    chunks_df = counts_df.filter(~is_skewed).withColumn("_start", F.lit(0))
    if counts_df.filter(is_skewed).count():
        chunk_starts = F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_RUN))
        skewed_df = counts_df.filter(is_skewed).withColumn(
            "_start", F.explode(chunk_starts)
        )
        chunks_df = chunks_df.union(
            repartition_across_cores(skewed_df, *map(column, skewed_df.columns))
        )

    indices = F.sequence(
        "_start", F.least(F.col("_start") + (COPIES_PER_RUN - 1), last_index)
    )
    return chunks_df.select(*map(column, df.columns), F.explode(indices).alias(name))


def _keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [observed(df, name).alias(name) for name in columns]
