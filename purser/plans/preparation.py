"""Prepare a manifest for modelling without dropping rows, treating invalid values as missing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import all_present, any_of
from purser.manifest import ANALYSIS_COLUMNS, CONTINUOUS_COLUMNS, KEY, NUMERIC_COLUMNS
from purser.operators.impute import impute_group_median, impute_median
from purser.operators.iterative import impute_iterative
from purser.operators.outliers import log_transform
from purser.operators.profile import aggregate_per_column
from purser.operators.relational import assert_rows, select_columns
from purser.plans.cleaning import CleaningStages
from purser.plans.passengers import (
    PASSENGER_RECIPE,
    with_age_group,
    with_family_features,
    nullify_negative_values,
)
from purser.plans.result import JobResult, finish
from purser.runtime import create_small_df, run_concurrently
from purser.sources.output import OutputFolder
from purser.sources.tables import read_table


def _with_age_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn(
        "age_source", F.when(F.isnull("age"), source).otherwise("observed")
    )


# Age imputation strategies. Each adds `age_source`, which records where a row's age came from.
AGE_IMPUTERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "group": lambda df: impute_group_median(df, "age", ["pclass", "sex"]),
    "median": lambda df: impute_median(_with_age_source(df, "overall"), ["age"]),
    "iterative": lambda df: impute_iterative(
        _with_age_source(df, "iterative"), NUMERIC_COLUMNS
    ),
}

_RECIPE_WITHOUT_AGE = replace(
    PASSENGER_RECIPE.only(*(name for name in ANALYSIS_COLUMNS if name != "age")),
    repair_negative={},
    clip=(),
)
_DERIVED_COLUMNS = ("age_source", "agegroup", "familysize", "isalone", "log_fare")


def run_preparation(
    spark: SparkSession, passengers_path: str, output_path: str, age_fill: str = "group"
) -> JobResult:
    """Entry point: run `prepare_manifest` on a manifest in Parquet or CSV."""
    required_columns = [KEY, *ANALYSIS_COLUMNS]
    passengers = read_table(
        spark, passengers_path, manifest.PASSENGER_SCHEMA, required_columns
    )
    return prepare_manifest(passengers, output_path, age_fill)


def prepare_manifest(
    passengers: DataFrame, output_path: str, age_fill: str = "group"
) -> JobResult:
    """Impute missing values, fix typos, add derived features, and write CSV to `prepared/`.

    No rows are dropped. Negative ages and fares are set to null first, so they do not affect the
    fill values. Ages are imputed last, using one of `AGE_IMPUTERS`: the median by class and sex,
    the overall median, or regression on the other numeric columns.
    """
    if age_fill not in AGE_IMPUTERS:
        raise ValueError(
            f"age_fill must be one of {list(AGE_IMPUTERS)}, not {age_fill!r}"
        )
    raw_df = select_columns(passengers, [KEY, *ANALYSIS_COLUMNS])
    output = OutputFolder(raw_df.sparkSession, output_path, "preparation")
    cleaning, counts = run_concurrently(
        output.spark,
        lambda: CleaningStages(nullify_negative_values(raw_df), _RECIPE_WITHOUT_AGE),
        aggregate_per_column(raw_df, ANALYSIS_COLUMNS, _imputation_counts).collect,
    )
    imputed_df = AGE_IMPUTERS[age_fill](cleaning.cleaned)

    has_negative = any_of(F.col(name) < 0 for name in CONTINUOUS_COLUMNS).eqNullSafe(
        True
    )
    is_complete = all_present(
        imputed_df, [row.column_name for row in counts if row.n_valid]
    )
    validated_df = assert_rows(
        imputed_df, is_complete & ~has_negative, "a gap or an impossible value remains"
    )
    features_df = log_transform(
        with_family_features(with_age_group(validated_df)), ["fare"]
    )
    saved_df = output.write_csv(
        "prepared", features_df.select(*raw_df.columns, *_DERIVED_COLUMNS)
    )

    schema = "column_name string, n_valid bigint, n_impossible bigint, n_filled bigint"
    reports = output.write_reports(
        {"fills": create_small_df(output.spark, counts, schema).coalesce(1)}
    )
    return finish(
        output,
        saved_df,
        {"age_fill": age_fill, "fills": cleaning.cleaner.fills},
        reports,
    )


def _imputation_counts(name: str, value: Column) -> dict[str, Column]:
    n_invalid = F.count_if(value < 0 if name in CONTINUOUS_COLUMNS else F.lit(False))
    n_valid = F.count(value) - n_invalid
    n_filled = F.when(n_valid > 0, F.count("*") - n_valid).otherwise(0)
    return {"n_valid": n_valid, "n_impossible": n_invalid, "n_filled": n_filled}
