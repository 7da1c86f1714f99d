"""Validate models trained on the study data against the cleaned manifest, with per-group metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.manifest import ANALYSIS_COLUMNS, LABEL, SHIP
from purser.models import metrics
from purser.models.classifier import Classifier
from purser.models.links import LINKS
from purser.operators.joins import normalise_join_key
from purser.operators.relational import select_columns
from purser.plans.cleaning import CleaningStages
from purser.plans.modelling import select_label_and_features
from purser.plans.passengers import PASSENGER_RECIPE
from purser.plans.result import JobResult, finish
from purser.runtime import staged, run_concurrently
from purser.sources.output import OutputFolder
from purser.sources.tables import read_table

_GROUP_COLUMNS = ["model", "group_column", "group_value"]
_BREAKDOWN_DIMENSIONS = ["all", "pclass", "sex", SHIP]
_METRIC_COLUMNS = [
    "n",
    "survivors",
    "expected_survivors",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "auc",
]


def run_validation(
    spark: SparkSession, study_path: str, passengers_path: str, output_path: str
) -> JobResult:
    """Entry point: run `validate_models` on labelled study data and a manifest in Parquet or CSV."""
    study = read_table(spark, study_path, manifest.STUDY_SCHEMA, ANALYSIS_COLUMNS)
    required_columns = [*ANALYSIS_COLUMNS, SHIP]
    passengers = read_table(
        spark, passengers_path, manifest.PASSENGER_SCHEMA, required_columns
    )
    return validate_models(study, passengers, output_path)


def validate_models(
    study: DataFrame, passengers: DataFrame, output_path: str
) -> JobResult:
    """Save each model's metrics to `validation/`: overall, and by class, sex and ship.

    The models are trained only on `study` and evaluated on cleaned passengers whose label was
    observed rather than imputed. Passengers with an imputed class are not assigned to any class.
    """
    output = OutputFolder(study.sparkSession, output_path, "validation")
    original_columns = {
        "outcome": F.col(LABEL),
        "recorded_class": F.col("pclass").cast("string"),
    }
    raw_df = select_columns(passengers, [*ANALYSIS_COLUMNS, SHIP]).withColumns(
        original_columns
    )
    classifier, cleaning = run_concurrently(
        output.spark,
        lambda: Classifier.train(study, *select_label_and_features(study)),
        lambda: CleaningStages(raw_df, PASSENGER_RECIPE),
    )
    is_labelled = F.col("outcome").isin(0, 1).eqNullSafe(True)
    predictors = _count_predictors_by_group(
        classifier, cleaning.cleaned.filter(is_labelled)
    )
    probabilities = predictors.withColumns(
        {
            model: LINKS[fit.link].probability(F.col(model))
            for model, fit in classifier.fits.items()
        }
    )
    # Unpivot last: inside a generator, Spark would not reuse a link function's common subexpressions.
    predictors, probabilities = (
        scores.unpivot(
            ["outcome", "count", *_BREAKDOWN_DIMENSIONS],
            list(classifier.fits),
            "model",
            "score",
        )
        for scores in (predictors, probabilities)
    )
    grouping_kwargs = {
        "by": ["model"],
        "each": _BREAKDOWN_DIMENSIONS,
        "weight": "count",
    }
    counts = metrics.confusion_counts(
        probabilities, "outcome", "score", expected=True, **grouping_kwargs
    )
    report = metrics.classification_metrics(counts).withColumns(
        {
            "survivors": F.col("tp") + F.col("fn"),
            "expected_survivors": F.col("expected"),
        }
    )
    report = report.join(
        metrics.roc_auc(predictors, "outcome", "score", **grouping_kwargs),
        _GROUP_COLUMNS,
    )

    is_dropped = cleaning.cleaner.is_impossible()
    excluded_counts = cleaning.filled.agg(
        F.count_if(is_dropped).alias("dropped_rows"),
        F.count_if(~is_dropped & ~is_labelled).alias("unlabelled_rows"),
    )
    saved_df, excluded_counts = run_concurrently(
        output.spark,
        lambda: output.write_table(
            "validation", report.select(*_GROUP_COLUMNS, *_METRIC_COLUMNS)
        ),
        excluded_counts.first,
    )
    problems = {model: fit.problems for model, fit in classifier.fits.items()}
    return finish(output, saved_df, {**excluded_counts.asDict(), "problems": problems})


def _count_predictors_by_group(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Count rows grouped by breakdown dimensions, `outcome` and each model's linear predictor."""
    terms = classifier.design.terms(df)
    fits = classifier.fits
    dimensions = {
        "pclass": F.col("recorded_class"),
        "sex": F.col("sex"),
        SHIP: normalise_join_key(SHIP),
    }
    columns = dimensions | {model: fit.predictor(terms) for model, fit in fits.items()}
    scored_df = df.select(
        "outcome", *(expr.alias(name) for name, expr in columns.items())
    )
    return staged(scored_df.groupBy(*scored_df.columns).count()).withColumn(
        "all", F.lit("all")
    )
