"""Feature engineering and model evaluation queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from purser import manifest
from purser.functions.columns import column, nan_to_null
from purser.manifest import KEY, LABEL
from purser.models import design, metrics, roles, split
from purser.models.terms import Terms, to_long_matrix, to_wide_matrix
from purser.operators.relational import get_column_kind, union_labelled
from purser.plans.modelling import select_label_and_features
from purser.runtime import create_small_df, run_concurrently
from purser.sources.tables import load

# In the survey table, the agency score is intended to predict rebooking.
BOOKING_LABEL = "rebooked"
BOOKING_SCORE = "agency_score"


def detect_binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label the model job would select in each of three tables, and its class balance."""
    table_names = ("study_passengers", "passenger_survey", "ship_weather")

    def describe_table_target(table_name: str) -> DataFrame:
        df = load(spark, data_dir, table_name)
        return roles.describe_target(df, roles.detect_binary_target(df, LABEL))

    target_dfs = run_concurrently(
        spark, *(partial(describe_table_target, name) for name in table_names)
    )
    return union_labelled(dict(zip(table_names, target_dfs)), "table_name")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features the model job would select for a known and an unknown schema."""
    rows = []
    for table_name in ("study_passengers", "passenger_survey"):
        df = load(spark, data_dir, table_name)
        label = roles.detect_binary_target(df, LABEL).name
        features, rule = roles.select_features(
            df, label, manifest.PREFERRED_FEATURES, manifest.IDENTIFIER_COLUMNS
        )
        for position, feature in enumerate(features, start=1):
            rows.append(
                (table_name, feature, position, get_column_kind(df, feature), rule)
            )
    schema = "table_name string, feature string, position int, kind string, rule string"
    return create_small_df(spark, rows, schema)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the manifest with the study table's levels; unseen values give all zeros."""
    study_df = load(spark, data_dir, "study_passengers")
    levels = design.fit_levels(study_df, ["pclass", *manifest.CATEGORY_COLUMNS])
    passengers_df = load(spark, data_dir, "passengers")
    terms = design.one_hot(passengers_df, levels)
    return to_long_matrix(passengers_df, KEY, terms, "int").drop("position")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete numeric design matrix of the survival models in long format."""
    study_df = load(spark, data_dir, "study_passengers")
    return to_long_matrix(study_df, KEY, _build_survival_terms(study_df))


def add_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix in wide format, intercept first, for use with another solver."""
    study_df = load(spark, data_dir, "study_passengers")
    return to_wide_matrix(study_df, KEY, _build_survival_terms(study_df))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model job's deterministic 80/20 stratified split of the study table."""
    labels_df = load(spark, data_dir, "study_passengers").select(KEY, LABEL)
    return split.stratified_split(labels_df, LABEL, KEY)


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold each survey response's agency score into a binary rebooking prediction."""
    survey_df = nan_to_null(
        load(spark, data_dir, "passenger_survey").select(KEY, BOOKING_SCORE)
    )
    return survey_df.withColumn(
        "predicted", metrics.predict_class(column(BOOKING_SCORE))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the agency score as a rebooking predictor."""
    return metrics.classification_metrics(
        _booking_confusion_counts(spark, data_dir)
    ).drop(*metrics.CELLS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses by actual and predicted rebooking."""
    return metrics.confusion_matrix(_booking_confusion_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the agency score as a rebooking predictor."""
    return metrics.roc_auc(
        load(spark, data_dir, "passenger_survey"), BOOKING_LABEL, BOOKING_SCORE
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the agency score's ROC AUC for each trip purpose, to within 0.002."""
    survey_df = load(spark, data_dir, "passenger_survey").dropna(subset="trip_purpose")
    return metrics.roc_auc_approx(
        survey_df, BOOKING_LABEL, BOOKING_SCORE, ["trip_purpose"]
    )


def _build_survival_terms(study_df: DataFrame) -> Terms:
    _, features = select_label_and_features(study_df)
    return design.add_intercept(
        design.FeatureEncoder.fit(study_df, features).terms(study_df)
    )


def _booking_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    survey_df = load(spark, data_dir, "passenger_survey")
    return metrics.confusion_counts(survey_df, BOOKING_LABEL, BOOKING_SCORE)
