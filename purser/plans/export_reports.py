"""Export reports, built from pre-aggregated counts to avoid extra scans of the input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import is_present
from purser.functions.numeric import percentage
from purser.manifest import AGE_GROUPS, ANALYSIS_COLUMNS, LABEL, SEXES, SURVIVAL_COLUMNS
from purser.operators.outliers import Fences, winsorize
from purser.operators.relational import filter_equals
from purser.operators.summaries import summarise
from purser.runtime import create_small_df

MISSING_PATTERN = "gap_pattern"


def with_missing_pattern(df: DataFrame) -> DataFrame:
    """Add a bitmask column with one bit set for each analysis column whose value is missing."""
    missing_flags = ((~is_present(df, name)).cast("int") for name in ANALYSIS_COLUMNS)
    return df.withColumn(
        MISSING_PATTERN, sum(flag * 2**i for i, flag in enumerate(missing_flags))
    )


def missing_values_report(counts: DataFrame) -> DataFrame:
    """Count missing values per column from `count_frequencies` of the 256 possible bitmasks.

    `any_column` counts the rows that would be lost by dropping incomplete rows.
    """
    pattern_counts = (
        counts.filter(F.col("column_name") == MISSING_PATTERN)
        .select("value", "n")
        .collect()
    )
    total = sum(n for _, n in pattern_counts)
    rows = []
    column_masks = {name: 2**i for i, name in enumerate(ANALYSIS_COLUMNS)}
    for name, mask in (
        column_masks | {"any_column": sum(column_masks.values())}
    ).items():
        n_missing = sum(n for pattern, n in pattern_counts if int(pattern) & mask)
        rows.append((name, n_missing, 100 * n_missing / total if total else None))
    schema = "column_name string, n_missing bigint, missing_pct double"
    return create_small_df(counts.sparkSession, rows, schema).coalesce(1)


def count_profiles(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Count rows as `copies`, grouped by the clipped analysis columns and unclipped age group."""
    binned_df = df.withColumn("agegroup_no", AGE_GROUPS.number(F.col("age")))
    grouped = winsorize(binned_df, fences).groupBy(*ANALYSIS_COLUMNS, "agegroup_no")
    return grouped.agg(F.count("*").alias("copies"))


def count_duplicates(profiles: DataFrame) -> int:
    """Return the number of duplicate rows on the analysis columns, excluding first occurrences."""
    duplicate_counts = profiles.groupBy(*ANALYSIS_COLUMNS).agg(
        (F.sum("copies") - 1).alias("repeats")
    )
    return duplicate_counts.agg(F.sum("repeats")).first()[0] or 0


def survival_reports(profiles: DataFrame, fare_offset: float) -> dict[str, DataFrame]:
    """Build both survival reports. Fares are shifted by `fare_offset` for numerical stability."""
    weight = F.col("copies")
    shifted_fare = F.col("fare") - fare_offset
    n = F.sum(weight)
    shifted_sum = F.sum(weight * shifted_fare)
    sum_of_squares = (
        F.sum(weight * shifted_fare * shifted_fare) - shifted_sum * shifted_sum / n
    )
    sum_of_squares = F.when(F.min("fare") == F.max("fare"), 0.0).otherwise(
        F.abs(sum_of_squares)
    )
    by_sex = summarise(
        filter_equals(profiles, "sex", *SEXES),
        ["pclass", "sex"],
        *_survival_aggregates(weight),
        (F.sum(weight * F.col("age")) / n).alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        (shifted_sum / n + fare_offset).alias("mean_fare"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_fare"),
    )
    age_group_structs = (
        F.struct(
            F.lit(group_no).alias("agegroup_no"),
            F.lit(label).alias("agegroup"),
            "pclass",
            *_survival_aggregates(
                F.when(F.col("agegroup_no") == group_no, weight).otherwise(0)
            ),
        )
        for group_no, label in enumerate(AGE_GROUPS.labels, start=1)
    )
    by_age = summarise(
        profiles, ["pclass"], F.array(*age_group_structs).alias("all")
    ).select(F.inline("all"))
    return {
        "class_and_sex": by_sex.sortWithinPartitions("pclass", "sex"),
        "age_groups": by_age.sortWithinPartitions("agegroup_no", "pclass"),
    }


def _survival_aggregates(weight: Column) -> list[Column]:
    total = F.sum(weight)
    survivors = F.sum(weight * F.zeroifnull(LABEL))
    aggregates = total, survivors, percentage(survivors, total)
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, SURVIVAL_COLUMNS)
    ]
