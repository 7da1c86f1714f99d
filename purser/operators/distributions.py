"""Aggregates for histograms, density curves and box plots, small enough to collect and plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import finite_or_null
from purser.functions.normal import normal_density
from purser.functions.numeric import zero_below
from purser.operators.outliers import Fences
from purser.operators.profile import aggregate_per_column
from purser.operators.quantiles import QUARTILES, compute_quantiles
from purser.runtime import create_small_df

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-12

# Beyond this many bandwidths a normal kernel is exactly 0 in double precision.
_KERNEL_RADIUS = 39


def histogram(df: DataFrame, name: str, bins: int = 30) -> DataFrame:
    """Count the finite values in equal-width bins from minimum to maximum, including empty bins.

    Bins are left-closed and right-open, except that the last also includes the maximum. A constant
    column gets a range of width 1.
    """
    values_df = df.select(finite_or_null(name).alias("value")).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        schema = "bin_no int, bin_low double, bin_high double, n bigint"
        return create_small_df(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_index = F.least(
        F.floor(bins * (F.col("value") - low) / (high - low)), F.lit(bins - 1)
    )
    counts_df = _sum_by_bin(
        values_df.select(bin_index.alias("slot"), F.lit(1).alias("weight")), bins
    )
    return counts_df.select(
        (F.col("slot") + 1).cast("int").alias("bin_no"),
        (low + F.col("slot") * (high - low) / bins).alias("bin_low"),
        (low + (F.col("slot") + 1) * (high - low) / bins).alias("bin_high"),
        F.col("weight").alias("n"),
    )


def kernel_density(
    df: DataFrame, name: str, points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute the exact Gaussian KDE of the finite values on an even grid, with Scott's bandwidth.

    `scaled_count` scales the curve to match a `histogram` of `bins` bins. Equal values are
    pre-aggregated, and each distinct value contributes only to grid points within the kernel
    radius. A constant column returns no rows.
    """
    value = F.col("value")
    values_df = df.select(finite_or_null(name).alias("value")).dropna()
    n, low, high, std = values_df.agg(
        F.count("*"), F.min(value), F.max(value), F.std(value)
    ).first()
    if low == high:
        schema = "point_no int, x double, density double, scaled_count double"
        return create_small_df(df.sparkSession, [], schema)

    bandwidth = std * n**-0.2
    step = (high - low) / (points - 1)
    centre = (value - low) / step
    radius = _KERNEL_RADIUS * bandwidth / step
    grid_indices = F.sequence(
        F.greatest(F.floor(centre - radius), F.lit(0)),
        F.least(F.ceil(centre + radius), F.lit(points - 1)),
    )
    x = low + F.col("slot") * (high - low) / (points - 1)
    weight = F.col("count") * normal_density((x - value) / bandwidth)
    kernels_df = (
        values_df.groupBy(value).count().withColumn("slot", F.explode(grid_indices))
    )

    density = zero_below(F.col("weight") / (n * bandwidth), MIN_DENSITY)
    return _sum_by_bin(
        kernels_df.select("slot", weight.alias("weight")), points
    ).select(
        F.col("slot").cast("int").alias("point_no"),
        x.alias("x"),
        density.alias("density"),
        (density * (n * (high - low) / bins)).alias("scaled_count"),
    )


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (the extremes within the fences) and outlier counts."""
    quartiles = compute_quantiles(df, columns, QUARTILES)

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        q1, median, q3 = quartiles[name].values
        is_outlier = Fences.around(q1, q3).exceeded_by(value)
        inlier = F.when(~is_outlier, value.cast("double"))
        return {
            "q1": F.lit(q1).cast("double"),
            "median": F.lit(median).cast("double"),
            "q3": F.lit(q3).cast("double"),
            "whisker_low": F.min(inlier),
            "whisker_high": F.max(inlier),
            "n_outliers": F.count_if(is_outlier),
        }

    return aggregate_per_column(df, columns, build_aggregates)


def _sum_by_bin(weights_df: DataFrame, n_bins: int) -> DataFrame:
    """Sum `weight` by the zero-based bin index `slot`, filling empty bins with 0."""
    zeros_df = weights_df.sparkSession.range(n_bins, numPartitions=1).withColumn(
        "weight", F.lit(0)
    )
    return (
        weights_df.union(zeros_df).groupBy("slot").agg(F.sum("weight").alias("weight"))
    )
