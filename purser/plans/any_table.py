"""Clean an arbitrary table by inferring each column's cleaning rules from its type and data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.functions.columns import is_floating_point
from purser.operators.outliers import Fences
from purser.operators.profile import screen_columns
from purser.operators.relational import (
    NUMERIC,
    cast_columns,
    drop_columns,
    get_column_kind,
)
from purser.plans.cleaning import CleaningStages, CleaningRecipe
from purser.plans.result import JobResult, finish
from purser.runtime import create_small_df
from purser.sources.output import OutputFolder
from purser.sources.tables import read_table

_SKIP_REASONS = ("constant", "identifier", "sparse")
_TREATMENT_SCHEMA = "column_name string, untreated string, fill string, lower_fence double, upper_fence double"


def run_cleaning(
    spark: SparkSession, input_path: str, key: str, output_path: str
) -> JobResult:
    """Entry point: run `clean_table` on a Parquet table or a plain or gzipped CSV file."""
    return clean_table(read_table(spark, input_path), key, output_path)


def infer_recipe(df: DataFrame) -> tuple[CleaningRecipe, dict[str, str]]:
    """Infer a recipe from the column types and return it with the reasons for skipped columns.

    Numeric columns are imputed with the median and all others with the mode. Only floating-point
    columns are clipped, since integers are counts, codes or ratings.
    """
    skipped_profiles = (
        screen_columns(df).filter("NOT keep").collect() if df.columns else []
    )
    skip_reasons = {
        row.column_name: ", ".join(
            reason for reason in _SKIP_REASONS if row[f"is_{reason}"]
        )
        for row in skipped_profiles
    }
    eligible_cols = [name for name in df.columns if name not in skip_reasons]
    numeric_cols = [
        name for name in eligible_cols if get_column_kind(df, name) == NUMERIC
    ]
    recipe = CleaningRecipe(
        fill_median=numeric_cols,
        fill_mode=[name for name in eligible_cols if name not in numeric_cols],
        clip=[name for name in numeric_cols if is_floating_point(df, name)],
    )
    return recipe, skip_reasons


def clean_table(df: DataFrame, key: str, output_path: str) -> JobResult:
    """Impute and clip the non-key columns using `infer_recipe`, and write all rows to `cleaned/`.

    Numeric non-key columns are cast to double, even if the recipe skips them. The `treatment`
    report has one row per non-key column.
    """
    values_df = drop_columns(df, [key])
    output = OutputFolder(df.sparkSession, output_path, "table cleaning")
    recipe, skip_reasons = infer_recipe(values_df)
    casts = {
        name: "double"
        for name in values_df.columns
        if get_column_kind(df, name) == NUMERIC
    }
    stages = CleaningStages(cast_columns(df, casts), recipe)
    saved_df = output.write_table("cleaned", stages.cleaner.verified(stages.clipped))

    fill_values = stages.cleaner.fills
    null_fences = Fences.around(None, None)
    report_rows = [
        (
            name,
            skip_reasons.get(name),
            str(fill_values[name]) if name in fill_values else None,
        )
        + stages.fences.get(name, null_fences)[2:]
        for name in values_df.columns
    ]
    report_df = create_small_df(output.spark, report_rows, _TREATMENT_SCHEMA).coalesce(
        1
    )
    reports = output.write_reports({"treatment": report_df})
    return finish(
        output,
        saved_df,
        {"saved_rows": saved_df.count(), "untreated": skip_reasons},
        reports,
    )
