"""Scalable exact quantiles.

Spark's `percentile` and `median` gather every distinct value in one task. This module finds
whole-column quantiles by iterative histogram refinement instead: count the values in coarse
buckets, keep the bucket containing the target rank, and subdivide it. Each pass is one scan with a
small map-side aggregation shared by all columns. No input rows are shuffled, and only the selected
buckets are collected. Counts and codes resolve in one pass, prices in two, and any double in at
most five.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from purser.functions.columns import all_present, column, observed
from purser.operators.ranking import running_totals
from purser.runtime import create_small_df

QUARTILES = (0.25, 0.5, 0.75)

# The first pass uses 128 buckets per power of two in the data, and later passes split each
# selected bucket into 4096, regardless of the row count.
_LEADING_BITS = 8
_FINE_CELLS = 4096
# Approximate mode starts with 512 buckets per power of two, resolving smooth data in one pass.
_ESTIMATE_BITS = 10
# Each pass keeps the buckets within this many ranks of a target position.
_REACH = 2


@dataclass
class OrderStatistics:
    """The non-null count of a series and its values at selected zero-based ranks."""

    count: int
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, fraction: float) -> float | None:
        """Interpolate linearly at position fraction * (count - 1); return None if empty."""
        if not self.count:
            return None
        position = _position(fraction, self.count)
        low = self.values[math.floor(position)]
        high = self.values[math.ceil(position)]
        weight = float(position % 1)
        return low if low == high else low * (1 - weight) + high * weight


class Quantiles(NamedTuple):
    """The non-missing count of a column and its quantiles, in the requested order."""

    count: int
    values: list[float | None]


class _Bucket(NamedTuple):
    """A histogram bucket of `size` values from `low` to `high`, starting at `first_rank`."""

    series: int
    first_rank: int
    size: int
    low: float
    high: float


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles of each column, ignoring missing values.

    Results are exact by default; `rank_error` is the allowed rank error as a fraction of the count.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie between 0 and 1: {fractions}")
    if not columns:
        return {}
    series = [observed(df, name).cast("double") for name in columns]

    def get_adjacent_ranks(counts: list[int]) -> Iterator[list[int]]:
        for count in counts:
            positions = [_position(fraction, count) for fraction in fractions]
            yield [*map(math.floor, positions), *map(math.ceil, positions)]

    order_stats = compute_order_statistics(
        df, series, fractions, get_adjacent_ranks, rank_error
    )
    return {
        name: Quantiles(
            stats.count, [stats.quantile(fraction) for fraction in fractions]
        )
        for name, stats in zip(columns, order_stats)
    }


def compute_order_statistics(
    df: DataFrame,
    series: Sequence[Column],
    fractions: Sequence[float],
    choose_ranks: Callable[[list[int]], Iterable[Iterable[int]]],
    rank_error: float = 0.0,
) -> list[OrderStatistics]:
    """Find the values at selected ranks of each series, skipping nulls.

    The series must be all doubles without NaN or all integers. `choose_ranks` receives their counts
    and returns the target ranks for each, all within two ranks of a position fraction * (count - 1).
    `df` is scanned repeatedly and must not change between scans.
    """
    bits = _ESTIMATE_BITS if rank_error else _LEADING_BITS
    counts, buckets = _scan_coarse_buckets(df, series, fractions, bits)
    order_stats = [OrderStatistics(count) for count in counts]
    target_ranks = [set(ranks) for ranks in choose_ranks(counts)]
    while True:
        unresolved = {
            bucket: ranks
            for bucket in buckets
            if (
                ranks := _resolve_ranks(
                    bucket,
                    target_ranks[bucket.series],
                    order_stats[bucket.series],
                    rank_error,
                )
            )
        }
        if not unresolved:
            return order_stats
        buckets = _refine_buckets(df, series, unresolved)


def group_quantile(
    df: DataFrame, name: str, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Compute the exact `quantile` of a column per group, for any number and size of groups.

    Rows with a missing value in the column or in a grouping key are excluded.
    """
    value = column(name).cast("double").alias("_value")
    complete_df = df.filter(all_present(df, [name, *keys]))
    counts_df = complete_df.groupBy(*map(column, keys), value).agg(
        F.count("*").alias("_copies")
    )

    position = (F.col("group_weight") - 1) * float(fraction)
    first_rank = F.col("weight_before")
    last_rank = first_rank + F.col("_copies") - 1
    adjacent_df = running_totals(counts_df, keys, "_value", "_copies").filter(
        (first_rank <= F.ceil(position)) & (last_rank >= F.floor(position))
    )
    low = F.min("_value")
    high = F.max("_value")
    weight = F.max(position % 1)
    quantile = F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
    return adjacent_df.groupBy(*map(column, keys)).agg(quantile.alias("quantile"))


def _position(fraction: float, count: int) -> Fraction:
    return Fraction(str(fraction)) * (count - 1)


def _leading_bits_bucket(value: Column, bits: int) -> Column:
    """Map a number to an order-preserving bucket key without knowing the column's range.

    Veltkamp's splitting keeps the leading bits, which gives 2**(bits - 1) buckets per power of
    two. Scaling down first avoids overflow, and each infinity gets its own bucket.
    """
    scaled = value * 2.0**-64
    split_product = scaled * (2.0 ** (53 - bits) + 1)
    return F.nanvl(split_product - (split_product - scaled), scaled)


def _scan_coarse_buckets(
    df: DataFrame, series: Sequence[Column], fractions: Sequence[float], bits: int
) -> tuple[list[int], list[_Bucket]]:
    """Return the count of each series and its coarse buckets near the requested quantiles."""
    stacked_df = df.select(F.posexplode(F.array(*series)).alias("part", "value"))
    positions = F.transform(
        F.lit(list(map(float, fractions))), lambda f: f * (F.col("total") - 1)
    )
    counts, buckets = [0] * len(series), []
    for series_idx, total, *fields in _cells_near(
        stacked_df, _leading_bits_bucket(F.col("value"), bits), positions
    ):
        counts[series_idx] = total
        buckets.append(_Bucket(series_idx, *fields))
    return counts, buckets


def _refine_buckets(
    df: DataFrame, series: Sequence[Column], unresolved: dict[_Bucket, list[int]]
) -> list[_Bucket]:
    """Split each bucket into equal-width sub-buckets and return those near its unresolved ranks."""
    parents = list(unresolved)
    series_indices = sorted({bucket.series for bucket in parents})
    values = F.array(*(series[i] for i in series_indices))
    stacked_df = df.select(F.posexplode(values).alias("series", "value"))

    # Small enough to broadcast: at most two rows per series and fraction.
    value_type = stacked_df.schema["value"].dataType.simpleString()
    bounds_df = create_small_df(
        df.sparkSession,
        [
            (i, series_indices.index(bucket.series), bucket.low, bucket.high)
            for i, bucket in enumerate(parents)
        ],
        f"part int, series int, low {value_type}, high {value_type}",
    )
    in_range_df = stacked_df.join(F.broadcast(bounds_df), "series").filter(
        "value BETWEEN low AND high"
    )
    sub_bucket = F.expr(f"floor((value - low) / (high - low) * {_FINE_CELLS})")
    positions = [
        [rank - bucket.first_rank for rank in ranks]
        for bucket, ranks in unresolved.items()
    ]
    rows = _cells_near(in_range_df, sub_bucket, F.get(F.lit(positions), "part"))
    if {row.part: row.total for row in rows} != {
        i: bucket.size for i, bucket in enumerate(parents)
    }:
        raise RuntimeError("the table changed between two scans; checkpoint it first")
    return [
        _Bucket(parents[i].series, parents[i].first_rank + offset, *rest)
        for i, _, offset, *rest in rows
    ]


def _cells_near(stacked: DataFrame, cell: Column, positions: Column) -> list[Row]:
    """Count each `part`'s values by bucket key `cell` and collect buckets near its `positions`."""
    histogram_df = (
        stacked.dropna(subset=["part", "value"])
        .groupBy("part", cell)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    running_window = Window.partitionBy("part").orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, first_rank = F.col("size"), F.col("first")
    ranked_df = histogram_df.select(
        "part",
        F.sum(size).over(full_window).alias("total"),
        (F.sum(size).over(running_window) - size).alias("first"),
        size,
        "low",
        "high",
    )
    is_near = F.exists(
        positions,
        lambda pos: pos.between(first_rank - _REACH, first_rank + size + _REACH - 1),
    )
    return ranked_df.filter(is_near).collect()


def _resolve_ranks(
    cell: _Bucket, target_ranks: set[int], stats: OrderStatistics, rank_error: float
) -> list[int]:
    """Record in `stats` the target ranks a bucket resolves, and return its unresolved ranks."""
    first_rank = cell.first_rank
    last_rank = cell.first_rank + cell.size - 1
    unresolved = []
    for rank in (
        rank
        for rank in target_ranks - set(stats.values)
        if first_rank <= rank <= last_rank
    ):
        distance, nearest_value = min(
            (rank - first_rank, cell.low), (last_rank - rank, cell.high)
        )
        if distance <= rank_error * stats.count or cell.low == cell.high:
            stats.values[rank] = nearest_value
        else:
            unresolved.append(rank)
    return unresolved
