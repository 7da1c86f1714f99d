"""Profiling queries for raw tables: shapes, missing values, distributions and duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from purser.manifest import (
    ANALYSIS_COLUMNS,
    CATEGORY_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    SHIP,
)
from purser.operators import duplicates, frequencies, profile
from purser.operators.impute import impute_mode
from purser.operators.quantiles import compute_quantiles
from purser.operators.relational import NUMERIC, select_by_type, union_labelled
from purser.runtime import create_small_df, run_concurrently
from purser.sources.tables import load

RAW_TABLES = ("passengers", "passenger_survey")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Maximum rank error of approximate quantiles, as a fraction of the number of values.
RANK_ERROR = 0.001


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw tables."""
    shapes = {
        name: profile.table_shape(load(spark, data_dir, name)) for name in RAW_TABLES
    }
    return union_labelled(shapes, "table_name")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the raw tables with its data type, kind and non-null count."""
    info_by_table = {
        name: profile.column_info(load(spark, data_dir, name)) for name in RAW_TABLES
    }
    return union_labelled(info_by_table, "table_name")


def screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns of the raw tables that are constant, identifier-like or too sparse to analyse."""

    def screen_table(table_name: str) -> DataFrame:
        return profile.screen_columns(load(spark, data_dir, table_name))

    report_dfs = run_concurrently(
        spark, *(partial(screen_table, name) for name in RAW_TABLES)
    )
    return union_labelled(dict(zip(RAW_TABLES, report_dfs)), "table_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric manifest columns."""
    return profile.describe(load(spark, data_dir, "passengers"), NUMERIC_COLUMNS)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the survey table's many numeric columns using cheaper, approximate quartiles."""
    numeric_df = select_by_type(
        load(spark, data_dir, "passenger_survey").drop(KEY), NUMERIC
    )
    return profile.describe(numeric_df, numeric_df.columns, RANK_ERROR)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the high-cardinality survey columns."""
    quantiles_by_column = compute_quantiles(
        load(spark, data_dir, "passenger_survey"),
        ["distance_km", "onboard_spend", "agency_score"],
        [pct / 100 for pct in PERCENTILES],
    )
    rows = [
        (name, pct, count, value)
        for name, (count, values) in quantiles_by_column.items()
        for pct, value in zip(PERCENTILES, values)
    ]
    return create_small_df(
        spark, rows, "column_name string, pct int, n bigint, value double"
    )


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing values in each manifest column."""
    return profile.missing_percent(load(spark, data_dir, "passengers"))


def complete_case_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the manifest is lost if incomplete rows are dropped, not imputed."""
    return profile.complete_case_loss(
        load(spark, data_dir, "passengers"), ANALYSIS_COLUMNS
    )


def missing_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age missingness by outcome, class, sex and port to check whether it is random."""
    group_columns = [LABEL, "pclass", *CATEGORY_COLUMNS]
    return profile.missing_by_group(
        load(spark, data_dir, "passengers"), "age", group_columns
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sex, port and ship value, most frequent first, to reveal typos."""
    return frequencies.value_counts(
        load(spark, data_dir, "passengers"), [*CATEGORY_COLUMNS, SHIP]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw ship names in the manifest."""
    return frequencies.distinct_values(load(spark, data_dir, "passengers"), SHIP)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per port after imputation, ordered by first appearance, for a count plot."""
    imputed_df = impute_mode(load(spark, data_dir, "passengers"), ["embarked"])
    return frequencies.category_counts(imputed_df, "embarked", KEY)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate manifest rows over all non-key columns and over the analysis columns."""
    records_df = load(spark, data_dir, "passengers").drop(KEY)
    scopes = {"record": records_df.columns, "analysis": ANALYSIS_COLUMNS}
    counts = {
        scope: duplicates.count_duplicates(records_df, columns)
        for scope, columns in scopes.items()
    }
    return union_labelled(counts, "scope")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manifest column's cardinality to find those with too many levels to encode."""
    return profile.approx_distinct_counts(load(spark, data_dir, "passengers"))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets, cabins and ships that make up at least 0.2% of their column's non-null values."""
    passengers_df = load(spark, data_dir, "passengers")
    return frequencies.find_frequent_values(passengers_df, ["ticket", "cabin", SHIP])
