"""Cleaning jobs that turn a raw passenger manifest into a CSV export, a table or subsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import nan_to_null
from purser.manifest import ANALYSIS_COLUMNS, KEY, SHIP
from purser.operators.joins import Lookup
from purser.operators.relational import (
    drop_columns,
    filter_equals,
    select_columns,
    select_existing,
)
from purser.operators.spelling import correct_typos
from purser.plans import export_reports
from purser.plans.cleaning import Cleaner, CleaningStages
from purser.plans.ingest import load_manifests
from purser.plans.passengers import (
    PASSENGER_RECIPE,
    enrich,
    build_weather_lookup,
    with_age_group,
)
from purser.plans.result import JobResult, finish
from purser.runtime import staged, run_concurrently
from purser.sources.output import OutputFolder
from purser.sources.tables import read_lines, read_table

_EXPORT_JOB = "export"

# Writes the cleaned rows to the export and returns the saved table with its row and column counts.
_ExportWriter = Callable[[DataFrame], tuple[DataFrame, dict[str, int]]]


def run_export(
    spark: SparkSession,
    passengers_path: str,
    weather_path: str,
    output_path: str,
    strict: bool = False,
) -> JobResult:
    """Entry point: run `export_manifest` on a manifest and a weather table in Parquet or CSV."""
    required_columns = [*([KEY] if strict else []), *ANALYSIS_COLUMNS, SHIP]
    passengers, weather = run_concurrently(
        spark,
        partial(
            read_table,
            spark,
            passengers_path,
            manifest.PASSENGER_SCHEMA,
            required_columns,
        ),
        partial(read_weather, spark, weather_path),
    )
    return export_manifest(passengers, weather, output_path, strict)


def run_export_from_lines(
    spark: SparkSession, lines_path: str, weather_path: str, output_path: str
) -> JobResult:
    """Entry point: run `export_manifest` on raw CSV lines, saving rejected lines to `ingest/`."""
    lines = read_lines(spark, lines_path)
    weather = read_weather(spark, weather_path)
    ingest_result = load_manifests(
        lines, OutputFolder(spark, output_path, _EXPORT_JOB).path("ingest")
    )
    return export_manifest(ingest_result.table, weather, output_path).after(
        ingest_result
    )


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the weather columns required for enrichment."""
    required_columns = [manifest.SHIP_NAME, *manifest.WEATHER_COLUMNS]
    return read_table(spark, path, manifest.WEATHER_SCHEMA, required_columns)


def export_manifest(
    passengers: DataFrame, weather: DataFrame, output_path: str, strict: bool = False
) -> JobResult:
    """Clean a manifest, add age groups and weather, and write it as CSV to `export/`.

    By default the export keeps outliers and duplicates, and only the duplicate count and the age
    and fare statistics use a clipped copy. With `strict`, rows are clipped and deduplicated before
    export and reporting; this also merges distinct passengers who match on every analysis column.
    """
    passengers = select_existing(passengers, [KEY, *ANALYSIS_COLUMNS, SHIP])
    output = OutputFolder(passengers.sparkSession, output_path, _EXPORT_JOB)
    flagged_df = export_reports.with_missing_pattern(passengers)
    cleaning, ships = run_concurrently(
        output.spark,
        lambda: CleaningStages(
            flagged_df, PASSENGER_RECIPE, also_count=[export_reports.MISSING_PATTERN]
        ),
        lambda: build_weather_lookup(weather),
    )
    run_flow = _run_strict_flow if strict else _run_normal_flow
    result, missing_reports = run_concurrently(
        output.spark,
        lambda: run_flow(
            cleaning, partial(_write_export, cleaning.cleaner, ships, output), output
        ),
        lambda: output.write_reports(
            {"missing": export_reports.missing_values_report(cleaning.counts)}
        ),
    )
    fitted_params = {
        "fills": cleaning.cleaner.fills,
        "fences": {name: fences._asdict() for name, fences in cleaning.fences.items()},
    }
    return finish(
        output,
        result.table,
        {**fitted_params, **result.summary},
        {**missing_reports, **result.reports},
    )


def save_cleaned(passengers: DataFrame, output_path: str) -> JobResult:
    """Save the cleaned manifest with IDs to `passengers/` and the fitted cleaner to `learned/`."""
    output = OutputFolder(passengers.sparkSession, output_path, "cleaned table")
    cleaning = CleaningStages(
        select_columns(passengers, [KEY, *ANALYSIS_COLUMNS, SHIP]), PASSENGER_RECIPE
    )
    saved_df, _ = run_concurrently(
        output.spark,
        lambda: output.write_table(
            "passengers", cleaning.cleaner.verified(cleaning.cleaned)
        ),
        lambda: cleaning.cleaner.save(output),
    )
    return finish(
        output,
        saved_df,
        {"fills": cleaning.cleaner.fills, "saved_rows": saved_df.count()},
    )


def split_by_sex(
    passengers: DataFrame,
    output_path: str,
    without: Sequence[str] = ("name", "ticket", "cabin", SHIP),
) -> JobResult:
    """Fix typos, save `subsets/sex=male` and `subsets/sex=female`, and return both stacked."""
    df = nan_to_null(drop_columns(passengers, without))
    output = OutputFolder(df.sparkSession, output_path, "subsets")
    df = correct_typos(df, {"sex": manifest.SEXES}, manifest.TYPO_SIMILARITY_CUTOFF)
    saved_df = output.write_table(
        "subsets", filter_equals(df, "sex", *manifest.SEXES), ["sex"]
    )
    row_counts = dict.fromkeys(manifest.SEXES, 0) | dict(
        saved_df.groupBy("sex").count().collect()
    )
    return finish(
        output,
        saved_df,
        {**row_counts, "left_out": passengers.count() - sum(row_counts.values())},
    )


def _run_normal_flow(
    cleaning: CleaningStages, export: _ExportWriter, output: OutputFolder
) -> JobResult:
    def analyse_clipped_rows() -> list:
        profiles = staged(
            export_reports.count_profiles(cleaning.cleaned, cleaning.fences)
        )
        return run_concurrently(
            output.spark,
            lambda: _write_survival_reports(output, cleaning, profiles),
            lambda: export_reports.count_duplicates(profiles),
        )

    (saved_df, shape), (reports, n_duplicates) = run_concurrently(
        output.spark, partial(export, cleaning.cleaned), analyse_clipped_rows
    )
    return JobResult(saved_df, {"duplicates_kept": n_duplicates, **shape}, reports)


def _run_strict_flow(
    cleaning: CleaningStages, export: _ExportWriter, output: OutputFolder
) -> JobResult:
    observation = Observation()
    n_duplicates = F.zeroifnull(F.sum(F.col("n_copies") - 1))
    deduplicated_df = cleaning.deduplicated(KEY).drop(export_reports.MISSING_PATTERN)
    staged_df = staged(
        deduplicated_df.observe(observation, n_duplicates.alias("duplicates_dropped"))
    )
    profiles = with_age_group(staged_df).withColumn("copies", F.lit(1))
    (saved_df, shape), reports = run_concurrently(
        output.spark,
        lambda: export(staged_df),
        lambda: _write_survival_reports(output, cleaning, profiles),
    )
    return JobResult(saved_df, {**observation.get, **shape}, reports)


def _write_export(
    cleaner: Cleaner, ships: Lookup, output: OutputFolder, rows: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    export_df = select_columns(
        enrich(cleaner.verified(rows), ships), manifest.EXPORT_COLUMNS
    )
    observation = Observation()
    saved_df = output.write_csv(
        "export", export_df.observe(observation, F.count("*").alias("exported_rows"))
    )
    return saved_df, {**observation.get, "exported_columns": len(saved_df.columns)}


def _write_survival_reports(
    output: OutputFolder, cleaning: CleaningStages, profiles: DataFrame
) -> dict[str, DataFrame]:
    fare_offset = cleaning.fences["fare"].q1 or 0.0
    return output.write_reports(export_reports.survival_reports(profiles, fare_offset))
