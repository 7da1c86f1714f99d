"""Run Purser's jobs on files and folders. Tables are Parquet unless they end in .csv or .gz."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from purser import manifest
from purser.plans import (
    any_table,
    exploration,
    export,
    ingest,
    modelling,
    preparation,
    upsert,
    validation,
)
from purser.plans.result import JobResult
from purser.queries.catalog import all_queries
from purser.session import build_session
from purser.sources.csv_lines import LINES_SCHEMA
from purser.sources.tables import read_lines, read_stream, read_table
from purser.streaming import records, reports
from purser.streaming.sinks import RunningJob

Job = Callable[[SparkSession, Namespace], JobResult | RunningJob | DataFrame]

_PATH_ARG_HELP = {
    "passengers": "the passenger manifest",
    "weather": "the table of sailings and their weather",
    "lines": "a Parquet table of raw CSV lines or, for batch jobs, files such as 'in/*.csv'",
    "files": "a headed CSV file, plain or gzip, or several such as 'in/*.csv'",
    "feed": "Parquet files of new and corrected passenger records",
    "table": "the input table",
    "uploads": "a folder of .csv, .csv.gz and .gz files",
    "training": "a labelled table to train on",
    "model": "the output folder of a model job",
    "data": "a folder with each table as <name>.parquet",
    "output": "an empty folder, or the one this job wrote to before",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("purser").setLevel(logging.INFO)
    try:
        _show_result(
            options.job(build_session(f"purser {options.command}"), options),
            options.rows,
        )
    except (ValueError, OSError, AnalysisException) as error:
        print(f"purser: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="purser", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Job, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        subparser.add_argument(
            "--rows", type=int, default=30, help="rows to print of each table"
        )
        subparser.set_defaults(job=job)
        return subparser

    load_parser = add_command("load-csv", _load_csv, "files", "output")
    load_parser.add_argument(
        "--schema", help='types such as "id bigint, age double"; others are inferred'
    )
    add_command("load-lines", _load_lines, "lines", "output")
    add_command("check-lines", _check_lines, "lines", "output")
    clean_parser = add_command("clean", _clean, "passengers", "weather", "output")
    clean_parser.add_argument(
        "--strict", action="store_true", help="also clip outliers and deduplicate"
    )
    add_command("clean-lines", _clean_lines, "lines", "weather", "output")
    clean_any_parser = add_command("clean-any", _clean_any, "table", "output")
    clean_any_parser.add_argument(
        "--key", required=True, help="the id column, which is left as it is"
    )
    prepare_parser = add_command("prepare", _prepare, "passengers", "output")
    prepare_parser.add_argument(
        "--age-fill", choices=preparation.AGE_IMPUTERS, default="group"
    )
    add_command("store-cleaned", _store_cleaned, "passengers", "output")
    add_command("split", _split, "passengers", "output")
    add_command("upsert", _upsert, "passengers", "feed", "output")
    add_command("explore", _explore, "table", "output")

    model_parser = add_command("model", _model, "table", "output")
    model_parser.add_argument(
        "--key", help="a column that is unique, which makes the split cheaper"
    )
    model_parser.add_argument(
        "--derive", action="store_true", help="add family size and title first"
    )
    model_parser.add_argument(
        "--categorical", nargs="+", default=[], help="numbers to encode as levels"
    )
    add_command("model-uploads", _model_uploads, "uploads", "output")
    add_command("score", _score, "model", "table", "output")
    add_command("validate", _validate, "training", "passengers", "output")

    add_command("stream-lines", _stream_lines, "lines", "output")
    add_command(
        "stream-clean", _stream_clean, "feed", "passengers", "weather", "output"
    )
    add_command("stream-impute", _stream_impute, "feed", "passengers", "output")
    add_command("stream-distinct", _stream_distinct, "feed", "output")
    add_command("stream-score", _stream_score, "feed", "training", "output")
    add_command("stream-survival", _stream_survival, "feed", "output")
    add_command("stream-missing", _stream_missing, "feed", "output")
    add_command("stream-fares", _stream_fares, "feed", "passengers", "output")
    for name, subparser in subparsers.choices.items():
        if name.startswith("stream-"):
            subparser.add_argument(
                "--every", help='keep running at an interval such as "1 minute"'
            )

    add_command("query", _query, "data").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _load_csv(spark: SparkSession, options: Namespace) -> JobResult:
    """Load arbitrary CSV files into a typed table and quarantine malformed records."""
    return ingest.load_csv(spark, options.files, options.schema, options.output)


def _load_lines(spark: SparkSession, options: Namespace) -> JobResult:
    """Parse raw CSV lines into a typed table and a quarantine table."""
    lines_df = read_lines(spark, options.lines)
    return ingest.load_manifests(lines_df, options.output)


def _check_lines(spark: SparkSession, options: Namespace) -> JobResult:
    """List the raw CSV lines that would be rejected, without loading any."""
    lines_df = read_lines(spark, options.lines)
    return ingest.check_manifests(lines_df, options.output)


def _clean(spark: SparkSession, options: Namespace) -> JobResult:
    """Clean a manifest, add age groups and weather, and export it as CSV."""
    paths = options.passengers, options.weather, options.output
    return export.run_export(spark, *paths, strict=options.strict)


def _clean_lines(spark: SparkSession, options: Namespace) -> JobResult:
    """Clean, enrich and export a manifest from raw CSV lines, quarantining malformed lines."""
    return export.run_export_from_lines(
        spark, options.lines, options.weather, options.output
    )


def _clean_any(spark: SparkSession, options: Namespace) -> JobResult:
    """Impute and clip any table, choosing each column's strategy from its type and content."""
    return any_table.run_cleaning(spark, options.table, options.key, options.output)


def _prepare(spark: SparkSession, options: Namespace) -> JobResult:
    """Impute a manifest without dropping rows, add derived features, and export it as CSV."""
    return preparation.run_preparation(
        spark, options.passengers, options.output, options.age_fill
    )


def _store_cleaned(spark: SparkSession, options: Namespace) -> JobResult:
    """Save a cleaned manifest as Parquet, along with the parameters fitted on it."""
    return export.save_cleaned(_read_passengers(spark, options), options.output)


def _split(spark: SparkSession, options: Namespace) -> JobResult:
    """Split a manifest by sex and save it as two tables."""
    return export.split_by_sex(_read_passengers(spark, options), options.output)


def _upsert(spark: SparkSession, options: Namespace) -> JobResult:
    """Upsert new and corrected records into a stored copy of the manifest."""
    passengers_df = _read_passengers(spark, options)
    feed_df = read_table(spark, options.feed, manifest.FEED_SCHEMA)
    return upsert.upsert_passengers(passengers_df, feed_df, options.output)


def _explore(spark: SparkSession, options: Namespace) -> JobResult:
    """Write summaries, chart data and significance tests for labelled passengers."""
    df = read_table(spark, options.table, manifest.STUDY_SCHEMA)
    return exploration.explore(df, options.output)


def _model(spark: SparkSession, options: Namespace) -> JobResult:
    """Fit, evaluate and save logit and probit models of a table's binary label."""
    paths = options.table, options.output
    return modelling.run_comparison(
        spark, *paths, options.key, options.derive, options.categorical
    )


def _model_uploads(spark: SparkSession, options: Namespace) -> JobResult:
    """Fit, evaluate and save logit and probit models on the union of the uploaded files."""
    return modelling.run_comparison_on_folder(spark, options.uploads, options.output)


def _score(spark: SparkSession, options: Namespace) -> JobResult:
    """Add the predictions of saved models to a table."""
    return modelling.run_scoring(spark, options.model, options.table, options.output)


def _validate(spark: SparkSession, options: Namespace) -> JobResult:
    """Evaluate models trained on a labelled table on a cleaned manifest, overall and per group."""
    return validation.run_validation(
        spark, options.training, options.passengers, options.output
    )


def _stream_lines(spark: SparkSession, options: Namespace) -> RunningJob:
    """Load a stream of CSV lines into a typed table and a quarantine table."""
    lines_df = read_stream(spark, options.lines, LINES_SCHEMA)
    return records.ingest_lines(lines_df, options.output, options.every)


def _stream_clean(spark: SparkSession, options: Namespace) -> RunningJob:
    """Clean and enrich streaming records using parameters fitted on a manifest."""
    passengers_df = _read_passengers(spark, options)
    weather_df = export.read_weather(spark, options.weather)
    feed_df = _read_feed(spark, options)
    return records.clean_and_enrich(
        feed_df, passengers_df, weather_df, options.output, options.every
    )


def _stream_impute(spark: SparkSession, options: Namespace) -> RunningJob:
    """Impute numeric columns of streaming records using regressions fitted on a manifest."""
    passengers_df = _read_passengers(spark, options)
    return records.impute(
        _read_feed(spark, options), passengers_df, options.output, options.every
    )


def _stream_distinct(spark: SparkSession, options: Namespace) -> RunningJob:
    """Deduplicate streaming records, keeping the first occurrence of each."""
    return records.drop_duplicates(
        _read_feed(spark, options), options.output, options.every
    )


def _stream_score(spark: SparkSession, options: Namespace) -> RunningJob:
    """Score streaming records with a logit model trained once."""
    train_df = read_table(
        spark, options.training, manifest.STUDY_SCHEMA, manifest.ANALYSIS_COLUMNS
    )
    return records.predict(
        _read_feed(spark, options), train_df, options.output, options.every
    )


def _stream_survival(spark: SparkSession, options: Namespace) -> RunningJob:
    """Maintain running survival rates by class and sex."""
    return reports.survival_rates(
        _read_feed(spark, options), options.output, options.every
    )


def _stream_missing(spark: SparkSession, options: Namespace) -> RunningJob:
    """Maintain running missing-value rates per day and column."""
    return reports.missing_by_day(
        _read_feed(spark, options), options.output, options.every
    )


def _stream_fares(spark: SparkSession, options: Namespace) -> RunningJob:
    """Maintain running fare statistics and outlier counts per ship."""
    passengers_df = _read_passengers(spark, options)
    return reports.fare_stats(
        _read_feed(spark, options), passengers_df, options.output, options.every
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one predefined query on a data folder."""
    return all_queries()[options.name](spark, options.data)


def _read_passengers(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_table(spark, options.passengers, manifest.PASSENGER_SCHEMA)


def _read_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_stream(spark, options.feed, manifest.FEED_SCHEMA)


def _show_result(result: JobResult | RunningJob | DataFrame, num_rows: int) -> None:
    if isinstance(result, RunningJob):
        result = result.finish()
    elif isinstance(result, JobResult):
        print(json.dumps(result.summary, indent=2, ensure_ascii=False))
        for name, report_df in result.reports.items():
            print(name)
            report_df.show(num_rows, truncate=False)
        result = result.table
    result.show(num_rows, truncate=40)
