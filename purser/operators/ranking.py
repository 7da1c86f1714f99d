"""Row numbers and running totals that avoid moving a whole table or group to a single task.

The table is sorted and range-partitioned. Each partition is processed locally and then offset by
the totals of the preceding partitions, so a very large group can span several partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.operators.joins import Lookup
from purser.runtime import checkpoint, create_small_df

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols_by_output: Mapping[str, Sequence[str]],
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers sorted by `order_by`, which must have no ties.

    `group_cols_by_output` maps each output column to its grouping columns; an empty sequence
    numbers the whole table. All output columns share one sort.
    """
    partitioned_df = numbered_df = _range_partition(df, order_by)
    for name, group_cols in group_cols_by_output.items():
        if group_cols:
            numbered_df = _add_group_totals(
                numbered_df, partitioned_df, group_cols, F.lit(1)
            )
        else:
            numbered_df = _add_row_offsets(numbered_df, partitioned_df)
        numbered_df = numbered_df.withColumn(name, F.col("_before") + start)
    return numbered_df.select(*map(column, [*df.columns, *group_cols_by_output]))


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add each group's exclusive cumulative sum (`weight_before`) and total (`group_weight`)."""
    partitioned_df = _range_partition(df, [*map(column, group_cols), column(order_col)])
    return _add_group_totals(
        partitioned_df, partitioned_df, group_cols, column(weight_col)
    ).select(
        *map(column, df.columns),
        F.col("_before").alias("weight_before"),
        F.col("_total").alias("group_weight"),
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    # Spark samples to pick range bounds, so checkpoint to give all readers the same partitioning.
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        )
    )


def _add_row_offsets(df: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    # Only one row per partition is collected and broadcast.
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_range int, _earlier bigint"
    )
    joined_df = df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn("_before", F.col("_earlier") + F.col("_position")).drop(
        "_earlier"
    )


def _add_group_totals(
    df: DataFrame, partitioned_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    keys = {name: column(name) for name in ["_range", *group_cols]}
    preceding_frame = (Window.unboundedPreceding, -1)

    # This window sees one subtotal per group and partition. Only groups that span several
    # partitions need offsets.
    group_window = Window.partitionBy(*map(column, group_cols))
    offset = F.sum("_part").over(
        group_window.orderBy("_range").rowsBetween(*preceding_frame)
    )
    other_partitions_sum = F.sum("_part").over(group_window) - F.col("_part")
    subtotals_df = partitioned_df.groupBy(*keys.values()).agg(
        F.sum(weight).alias("_part")
    )
    offsets_df = subtotals_df.select(
        *keys.values(),
        offset.alias("_earlier"),
        other_partitions_sum.alias("_elsewhere"),
    )
    joined_df = Lookup.of(offsets_df.filter(F.col("_elsewhere") > 0)).join(df, keys)

    local_window = Window.partitionBy(*keys.values())
    local_prefix_sum = F.sum(weight).over(
        local_window.orderBy("_position").rowsBetween(*preceding_frame)
    )
    totals = {
        "_before": F.zeroifnull(F.col("_earlier"))
        + F.coalesce(local_prefix_sum, F.lit(0)),
        "_total": F.zeroifnull(F.col("_elsewhere")) + F.sum(weight).over(local_window),
    }
    return joined_df.withColumns(totals).drop("_earlier", "_elsewhere")
