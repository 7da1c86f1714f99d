"""Chart data and significance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.functions.columns import finite_or_null
from purser.manifest import (
    CATEGORY_COLUMNS,
    CONTINUOUS_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SHIP,
)
from purser.operators import distributions, significance
from purser.operators.impute import impute_median
from purser.plans.exploration import explore
from purser.queries.cleaning import clean_columns
from purser.runtime import make_scratch_path
from purser.sources.tables import load


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries, chart data and test results for the labelled passengers in long format."""
    study = load(spark, data_dir, "study_passengers")
    return explore(study, make_scratch_path(spark, "exploration")).table


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the imputed ages with 30 equal-width bins."""
    return distributions.histogram(_load_imputed_ages(spark, data_dir), "age")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate to overlay on the age histogram."""
    return distributions.kernel_density(_load_imputed_ages(spark, data_dir), "age")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the cleaned ages and fares `before` and `after` clipping."""
    cleaning = clean_columns(spark, data_dir, "pclass", *CONTINUOUS_COLUMNS)
    stage_labels = {"cleaned": "before", "clipped": "after"}
    stats_df = cleaning.by_stage(
        distributions.boxplot_stats, CONTINUOUS_COLUMNS, list(stage_labels)
    )
    return stats_df.replace(stage_labels, subset="stage")


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean age and fare differ by class, port and ship using one-way ANOVA."""
    passengers = load(spark, data_dir, "passengers")
    return significance.anova_oneway(
        passengers, CONTINUOUS_COLUMNS, ["pclass", "embarked", SHIP]
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether survival is independent of class, sex, port and ship using chi-square tests."""
    passengers = load(spark, data_dir, "passengers")
    return significance.chi_square(
        passengers, ["pclass", *CATEGORY_COLUMNS, SHIP], LABEL
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric columns of the manifest."""
    return significance.correlation_matrix(
        load(spark, data_dir, "passengers"), NUMERIC_COLUMNS
    )


def _load_imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = load(spark, data_dir, "passengers").select(
        finite_or_null("age").alias("age")
    )
    return impute_median(ages, ["age"])
