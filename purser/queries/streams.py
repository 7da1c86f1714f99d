"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.manifest import FEED_SCHEMA
from purser.runtime import make_scratch_path
from purser.sources.csv_lines import LINES_SCHEMA
from purser.sources.tables import load, read_stream, table_path
from purser.streaming import records, reports


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines and count those skipped, rejected and loaded per manifest file."""
    lines = read_stream(spark, table_path(data_dir, "manifest_lines"), LINES_SCHEMA)
    return records.count_line_outcomes(
        records.ingest_lines(lines, _make_output_path(spark)).finish()
    )


def stream_clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, clean it using the stored manifest's statistics and join weather data."""
    passengers, weather = (
        load(spark, data_dir, name) for name in ("passengers", "ship_weather")
    )
    feed = _read_feed_stream(spark, data_dir)
    return records.clean_and_enrich(
        feed, passengers, weather, _make_output_path(spark)
    ).finish()


def stream_impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and impute numeric columns with saved regressions fit on the manifest."""
    passengers = load(spark, data_dir, "passengers")
    return records.impute(
        _read_feed_stream(spark, data_dir), passengers, _make_output_path(spark)
    ).finish()


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first occurrence of each distinct record."""
    return records.drop_duplicates(
        _read_feed_stream(spark, data_dir), _make_output_path(spark)
    ).finish()


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival probability per feed message with a logit model fit on the study table."""
    study = load(spark, data_dir, "study_passengers")
    return records.predict(
        _read_feed_stream(spark, data_dir), study, _make_output_path(spark)
    ).finish()


def stream_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by class and sex from each passenger's latest feed message."""
    return reports.survival_rates(
        _read_feed_stream(spark, data_dir), _make_output_path(spark)
    ).finish()


def stream_missing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's missing-value rate per day and column to detect upstream quality issues."""
    return reports.missing_by_day(
        _read_feed_stream(spark, data_dir), _make_output_path(spark)
    ).finish()


def stream_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per ship, counting outliers against the stored manifest's fences."""
    passengers = load(spark, data_dir, "passengers")
    return reports.fare_stats(
        _read_feed_stream(spark, data_dir), passengers, _make_output_path(spark)
    ).finish()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "passenger_feed"), FEED_SCHEMA)


def _make_output_path(spark: SparkSession) -> str:
    return make_scratch_path(spark, "stream")
