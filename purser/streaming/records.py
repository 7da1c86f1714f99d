"""Append-mode streaming jobs that parse, clean, deduplicate or score records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser import manifest
from purser.manifest import ANALYSIS_COLUMNS, KEY, NUMERIC_COLUMNS, SHIP
from purser.models.classifier import Classifier
from purser.operators.iterative import IterativeImputer
from purser.operators.relational import cast_columns
from purser.plans.cleaning import Cleaner, CleaningStages
from purser.plans.modelling import MODEL_DOCUMENT, select_label_and_features
from purser.plans.passengers import (
    PASSENGER_RECIPE,
    enrich,
    build_weather_lookup,
    nullify_negative_values,
)
from purser.runtime import run_concurrently
from purser.sources import csv_lines
from purser.sources.output import OutputFolder
from purser.streaming.arrivals import deduplicate_stream
from purser.streaming.sinks import RunningJob, Sink

_IMPUTER_DOCUMENT = "imputer"


def ingest_lines(
    lines: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Parse manifest lines into `lines/`, partitioned by outcome.

    Parsed and quarantined records are partitions of one table, so they commit atomically.
    """
    parsed_df = csv_lines.parse_lines(
        lines, StructType.fromDDL(manifest.PASSENGER_SCHEMA)
    )
    return Sink(lines.sparkSession, output_path, "lines", every).append(
        parsed_df, ["outcome"]
    )


def count_line_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, along with its loaded lines that have a null age."""
    outcome = F.col("outcome")
    return parsed_df.groupBy("file_id").agg(
        F.count_if(outcome == csv_lines.SKIPPED).alias("n_skipped"),
        F.count_if(outcome == csv_lines.QUARANTINED).alias("n_rejected"),
        F.count_if(outcome == csv_lines.LOADED).alias("n_loaded"),
        F.count_if((outcome == csv_lines.LOADED) & F.col("age").isNull()).alias(
            "n_missing_age"
        ),
    )


def clean_and_enrich(
    feed: DataFrame,
    passengers: DataFrame,
    weather: DataFrame,
    output_path: str,
    every: str | None = None,
) -> RunningJob:
    """Deduplicate and clean messages, add age group and weather, and append to `cleaned/`.

    Fill values and class means are fitted on `passengers` on the first run and then reused.
    New typos keep appearing, so they are corrected inline and a batch persists nothing extra.
    """
    sink = Sink(feed.sparkSession, output_path, "cleaned", every)
    cleaner, weather_lookup = run_concurrently(
        feed.sparkSession,
        lambda: _load_or_fit_cleaner(passengers, sink.output),
        lambda: build_weather_lookup(weather),
    )
    deduplicated_df = deduplicate_stream(
        feed.select("msg_id", *ANALYSIS_COLUMNS, SHIP), ["msg_id"]
    )
    enriched_df = enrich(
        cleaner.verified(cleaner.clean(deduplicated_df)), weather_lookup
    )
    return sink.append(enriched_df.select("msg_id", *manifest.EXPORT_COLUMNS))


def impute(
    feed: DataFrame, passengers: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Impute each message's missing and invalid numeric values and append it to `filled/`.

    The regression imputer is fitted on `passengers` before the stream first starts and saved, with
    its convergence status, as `imputer.json`. It is never fitted on the feed.
    """

    def fit_imputer() -> dict:
        training_df = nullify_negative_values(passengers)
        return IterativeImputer.fit(
            training_df, NUMERIC_COLUMNS, every_column=True
        ).to_document()

    sink = Sink(feed.sparkSession, output_path, "filled", every)
    imputer = IterativeImputer.from_document(
        sink.output.learn_once(_IMPUTER_DOCUMENT, fit_imputer)
    )
    deduplicated_df = deduplicate_stream(
        feed.select("msg_id", KEY, *NUMERIC_COLUMNS), ["msg_id"]
    )
    numeric_df = cast_columns(
        nullify_negative_values(deduplicated_df),
        dict.fromkeys(NUMERIC_COLUMNS, "double"),
    )
    n_filled = sum((F.isnull(name).cast("int") for name in imputer.columns), F.lit(0))
    return sink.append(imputer.transform(numeric_df.withColumn("n_filled", n_filled)))


def drop_duplicates(
    feed: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Append each distinct combination of the analysis columns to `distinct/`."""
    distinct_df = deduplicate_stream(feed.select(*ANALYSIS_COLUMNS), ANALYSIS_COLUMNS)
    return Sink(feed.sparkSession, output_path, "distinct", every).append(distinct_df)


def predict(
    feed: DataFrame, training_df: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Score messages with a logit model and append one result per message to `predictions/`.

    The model is trained on `training_df` before the stream first starts and reused on restarts.
    """

    def train_model() -> dict:
        return Classifier.train(
            training_df, *select_label_and_features(training_df), links=["logit"]
        ).to_document()

    sink = Sink(feed.sparkSession, output_path, "predictions", every)
    classifier = Classifier.from_document(
        sink.output.learn_once(MODEL_DOCUMENT, train_model)
    )
    scored_df = classifier.predict(feed).select(
        "msg_id",
        KEY,
        F.col("logit_prob").alias("probability"),
        F.col("logit_class").alias("predicted"),
    )
    return sink.append(deduplicate_stream(scored_df, ["msg_id"]))


def _load_or_fit_cleaner(passengers: DataFrame, output: OutputFolder) -> Cleaner:
    cleaner = Cleaner.load(output.spark, output.root, PASSENGER_RECIPE)
    if cleaner is None:
        # Skip typo correction when fitting: it affects neither fill values nor class means.
        fitted_cleaner = CleaningStages(
            passengers, replace(PASSENGER_RECIPE, vocabularies={})
        ).cleaner
        cleaner = replace(fitted_cleaner, recipe=PASSENGER_RECIPE)
        cleaner.save(output)
    return cleaner
