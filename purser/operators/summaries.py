"""Grouped statistics and outcome rates. Rows with a missing grouping key are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import all_present, column, observed
from purser.functions.numeric import Bins, percentage

RATE_COLUMNS = ("total", "positives", "rate_pct")

_STATISTICS = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}


def summarise(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by `keys`, evaluating all `stat_aggregates` and `rate_aggregates` in one scan."""
    return df.filter(all_present(df, keys)).groupBy(*map(column, keys)).agg(*aggregates)


def stat_aggregates(df: DataFrame, name: str, *statistics: str) -> list[Column]:
    """Build aggregates named `<statistic>_<name>`. Supports mean, std (sample), min and max."""
    value = observed(df, name)
    return [
        _STATISTICS[statistic](value).alias(f"{statistic}_{name}")
        for statistic in statistics
    ]


def rate_aggregates(
    outcome: Column, aliases: Sequence[str] = RATE_COLUMNS
) -> list[Column]:
    """Build aggregates for the non-null outcome count, their sum and the positive percentage."""
    total = F.count(outcome)
    positives = F.coalesce(F.sum(outcome), F.lit(0))
    measures = (total, positives, percentage(positives, total))
    return [
        measure.alias(name) for measure, name in zip(measures, aliases, strict=True)
    ]


def group_mean_where(
    df: DataFrame, condition: Column, keys: Sequence[str], name: str
) -> DataFrame:
    """Compute the mean of a column per group, over the rows that meet the condition."""
    return summarise(df.filter(condition), keys, *stat_aggregates(df, name, "mean"))


def group_range_stats(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Compute the mean, minimum and maximum of a column per group."""
    return summarise(df, keys, *stat_aggregates(df, name, "mean", "min", "max"))


def group_spread_stats(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Compute the mean and sample standard deviation of a column per group."""
    return summarise(df, keys, *stat_aggregates(df, name, "mean", "std"))


def outcome_rate(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    aliases: Sequence[str] = RATE_COLUMNS,
) -> DataFrame:
    """Compute the non-missing outcome count, positive count and positive percentage per group."""
    return summarise(df, keys, *rate_aggregates(observed(df, outcome), aliases))


def outcome_rate_by_bin(
    df: DataFrame,
    name: str,
    bins: Bins,
    keys: Sequence[str],
    outcome: str,
    aliases: Sequence[str] = RATE_COLUMNS,
    keep_empty: bool = True,
) -> DataFrame:
    """Compute `outcome_rate` for each `bin` (numbered by `bin_no`) of a column within each group.

    Uses conditional aggregation over all bins at once, so empty bins appear without a join.
    """
    binned_df = df.withColumns(
        {"_bin_no": bins.number(column(name)), "_outcome": observed(df, outcome)}
    )

    def aggregate_bin(bin_no: int, label: str) -> Column:
        in_bin = F.col("_bin_no") == bin_no
        return F.struct(
            F.lit(label).alias("bin"),
            F.lit(bin_no).alias("bin_no"),
            F.count_if(in_bin).alias("_rows"),
            *rate_aggregates(F.when(in_bin, F.col("_outcome")), aliases),
        )

    bin_aggs = F.array(
        *(
            aggregate_bin(bin_no, label)
            for bin_no, label in enumerate(bins.labels, start=1)
        )
    )
    rates_df = summarise(binned_df, keys, bin_aggs.alias("_cells"))
    rates_df = rates_df.select(*map(column, keys), F.inline("_cells"))
    return (rates_df if keep_empty else rates_df.filter(F.col("_rows") > 0)).drop(
        "_rows"
    )
