"""End-to-end cleaning jobs and reports on the cleaned manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.manifest import (
    ANALYSIS_COLUMNS,
    CATEGORY_COLUMNS,
    CONTINUOUS_COLUMNS,
    KEY,
    LABEL,
    SURVIVAL_COLUMNS,
)
from purser.operators.frequencies import value_counts
from purser.operators.outliers import winsorize
from purser.operators.profile import describe
from purser.operators.ranking import number_rows
from purser.plans import any_table, export, passengers, preparation
from purser.plans.cleaning import CleaningStages, CleaningRecipe, count_changes
from purser.runtime import make_scratch_path
from purser.sources.tables import load, table_path

CUSTOMER_RECIPE = CleaningRecipe(
    fill_median=["c_acctbal"],
    fill_mode=["c_mktsegment"],
    repair_negative={"c_acctbal": ["c_mktsegment"]},
    clip=["c_acctbal"],
)


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the manifest with missing and invalid values fixed, adding age groups and weather."""
    input_paths = table_path(data_dir, "passengers"), table_path(
        data_dir, "ship_weather"
    )
    return export.run_export(
        spark, *input_paths, make_scratch_path(spark, "export")
    ).table


def clean_and_enrich_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export in strict mode, which also clips outliers and deduplicates rows."""
    input_paths = table_path(data_dir, "passengers"), table_path(
        data_dir, "ship_weather"
    )
    return export.run_export(
        spark, *input_paths, make_scratch_path(spark, "export"), strict=True
    ).table


def clean_and_enrich_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export on raw CSV lines instead of a typed table."""
    input_paths = table_path(data_dir, "manifest_lines"), table_path(
        data_dir, "ship_weather"
    )
    return export.run_export_from_lines(
        spark, *input_paths, make_scratch_path(spark, "export")
    ).table


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the manifest, keeping its IDs, and save it with the fitted cleaning parameters."""
    output_path = make_scratch_path(spark, "cleaned")
    return export.save_cleaned(load(spark, data_dir, "passengers"), output_path).table


def split_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save male and female subsets without free-text columns and return their union."""
    output_path = make_scratch_path(spark, "subsets")
    return export.split_by_sex(load(spark, data_dir, "passengers"), output_path).table


def clean_other_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, repair and clip customer balances, reusing the pipeline with a different recipe."""
    customers_df = load(spark, data_dir, "customer").select(
        "c_custkey", "c_mktsegment", "c_acctbal"
    )
    stages = CleaningStages(customers_df, CUSTOMER_RECIPE)

    def clean_and_clip(df: DataFrame) -> DataFrame:
        return winsorize(stages.cleaner.clean(df), stages.fences)

    cleaned_df = count_changes(
        customers_df, CUSTOMER_RECIPE.columns, clean_and_clip, "changed"
    )
    return cleaned_df.withColumn("changed", F.col("changed") > 0)


def clean_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clip the survey table by column type, specifying only its key column."""
    input_path = table_path(data_dir, "passenger_survey")
    output_path = make_scratch_path(spark, "cleaned")
    return any_table.run_cleaning(spark, input_path, KEY, output_path).table


def prepare_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid values and add derived features, keeping every passenger."""
    paths = table_path(data_dir, "passengers"), make_scratch_path(spark, "prepared")
    return preparation.run_preparation(spark, *paths).table


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: totals, survivors and survival rate by class and sex after cleaning."""
    cleaned_df = clean_columns(spark, data_dir, LABEL, "pclass", "sex", "age").cleaned
    return passengers.class_and_sex_report(cleaned_df).select(
        "pclass", "sex", *SURVIVAL_COLUMNS
    )


def survival_by_agegroup_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival by age group and class after cleaning, youngest first, with empty groups."""
    cleaned_df = clean_columns(spark, data_dir, LABEL, "pclass", "age").cleaned
    order_by = [F.col("agegroup_no"), F.col("pclass")]
    report_df = number_rows(
        passengers.age_group_report(cleaned_df), order_by, {"position": []}, start=1
    )
    return report_df.select(
        "agegroup", "pclass", F.col("position").cast("int"), *SURVIVAL_COLUMNS
    )


def age_stats_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, minimum and maximum age by sex and class after cleaning and clipping."""
    clipped_df = clean_columns(spark, data_dir, "pclass", "sex", "age").clipped
    report_df = passengers.class_and_sex_report(clipped_df)
    return report_df.select("sex", "pclass", "mean_age", "min_age", "max_age")


def fare_stats_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare mean and standard deviation by sex and class after cleaning and clipping."""
    clipped_df = clean_columns(spark, data_dir, "pclass", "sex", "age", "fare").clipped
    return passengers.class_and_sex_report(clipped_df).select(
        "sex", "pclass", "mean_fare", "std_fare"
    )


def describe_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age and fare statistics across the raw, filled, cleaned and clipped stages."""
    stages = clean_columns(spark, data_dir, "pclass", *CONTINUOUS_COLUMNS)
    return stages.by_stage(describe, CONTINUOUS_COLUMNS)


def value_counts_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sex and port values after cleaning to verify the typo correction."""
    cleaned_df = clean_columns(spark, data_dir, "age", *CATEGORY_COLUMNS).cleaned
    return value_counts(cleaned_df, CATEGORY_COLUMNS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped and cells changed by each stage of strict cleaning."""
    return clean_columns(spark, data_dir, *ANALYSIS_COLUMNS).audit()


def compare_cleaning_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the survival report under normal and strict cleaning."""
    return passengers.flow_comparison_report(
        clean_columns(spark, data_dir, *ANALYSIS_COLUMNS).clipped
    )


def clean_columns(spark: SparkSession, data_dir: str, *columns: str) -> CleaningStages:
    """Build the manifest's cleaning stages for only the columns that a report depends on."""
    return CleaningStages(
        load(spark, data_dir, "passengers"), passengers.PASSENGER_RECIPE.only(*columns)
    )
