"""Modelling jobs that train, evaluate and save logit and probit models on a raw labelled table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import column
from purser.models import metrics, roles
from purser.models.classifier import Classifier
from purser.models.design import FeatureEncoder
from purser.models.fit import coefficient_table, fit_statistics
from purser.models.regression import fit_models
from purser.models.split import stratified_split
from purser.operators.impute import fill_missing, medians
from purser.operators.relational import select_columns, normalise_column_case
from purser.plans.ingest import load_uploads
from purser.plans.passengers import with_family_features, with_name_parts
from purser.plans.result import JobResult, finish
from purser.runtime import cached, create_small_df, run_concurrently
from purser.sources.output import OutputFolder, read_document
from purser.sources.tables import read_table
from purser.sources.uploads import list_uploads

MODEL_DOCUMENT = "classifier"

_COMPARISON_JOB = "model comparison"
_DERIVED_FEATURES = {"familysize", "isalone", "title"}
_FAMILY_COUNT_COLUMNS = ["sibsp", "parch"]
_METRIC_COLUMNS = [*metrics.CELLS, "accuracy", "precision", "recall", "f1", "auc"]
_COMPARISON_SCHEMA = (
    "model string, target string, n_features int, n_train bigint, n_test bigint, tn bigint, "
    "fp bigint, fn bigint, tp bigint, accuracy double, precision double, recall double, f1 double, "
    "auc double"
)


def run_comparison(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    key: str | None = None,
    derive: bool = False,
    categorical: Sequence[str] = (),
) -> JobResult:
    """Entry point: run `compare_models` on a Parquet table or a plain or gzipped CSV file.

    With `derive`, the `familysize`, `isalone` and `title` features are added first.
    """
    df = read_table(spark, input_path)
    if derive:
        df = with_derived_features(df)
    df = normalise_column_case(df, [*categorical, *([key] if key else [])])
    return compare_models(df, output_path, key, categorical)


def run_comparison_on_folder(
    spark: SparkSession, folder: str, output_path: str
) -> JobResult:
    """Entry point: run `compare_models` on a folder's .csv, .csv.gz and .gz files, ignoring case."""
    return compare_models_on_uploads(list_uploads(spark, folder), output_path)


def run_scoring(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> JobResult:
    """Entry point: score a table with previously saved models and write it to `scored/`."""
    classifier = load_classifier(spark, model_path)
    encoder, df = classifier.design, read_table(spark, input_path)
    missing_features = set(encoder.features) - {name.lower() for name in df.columns}
    if missing_features & _DERIVED_FEATURES:
        df = with_derived_features(df, encoder.medians)
    scored_df = classifier.predict(normalise_column_case(df, encoder.features))
    output = OutputFolder(spark, output_path, "scoring")
    saved_df = output.write_table("scored", scored_df)
    return finish(output, saved_df, {"scored_rows": saved_df.count()})


def compare_models_on_uploads(files: DataFrame, output_path: str) -> JobResult:
    """Ingest the uploaded files into `ingest/` and run `compare_models` on the combined records."""
    output = OutputFolder(files.sparkSession, output_path, _COMPARISON_JOB)
    ingest_result = load_uploads(files, output.path("ingest"))
    return compare_models(ingest_result.table.drop("file_id"), output_path).after(
        ingest_result
    )


def with_derived_features(
    passengers: DataFrame, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Add derived features, imputing missing family counts with `fill_values` (default: medians)."""
    df = normalise_column_case(passengers, ["name", *_FAMILY_COUNT_COLUMNS])
    if fill_values is None:
        fill_values = medians(
            roles.labelled_rows(df, select_label_and_features(df)[0]),
            _FAMILY_COUNT_COLUMNS,
        )
    imputed_df = fill_missing(
        df,
        {
            name: fill_values[name]
            for name in _FAMILY_COUNT_COLUMNS
            if name in fill_values
        },
    )
    return with_name_parts(with_family_features(imputed_df)).drop("surname")


def select_label_and_features(df: DataFrame) -> tuple[str, list[str]]:
    """The label and the features of a table; a `ValueError` if it has no binary label."""
    label = roles.detect_binary_target(df, manifest.LABEL).name
    if label is None:
        raise ValueError(
            f"no binary label: add {manifest.LABEL!r} or a column of only 0 and 1"
        )
    features = roles.select_features(
        df, label, manifest.PREFERRED_FEATURES, manifest.IDENTIFIER_COLUMNS
    )
    return label, features.names


def compare_models(
    df: DataFrame,
    output_path: str,
    key: str | None = None,
    categorical: Sequence[str] = (),
    prepare_on_all: bool = True,
) -> JobResult:
    """Fit logit and probit on 80% of the labelled rows and evaluate both on the other 20%.

    Returns one row per model, and saves the models and their coefficients, fit statistics and
    confusion matrices. `key` is an optional unique key column, and `categorical` lists the numeric
    columns to one-hot encode. Fill values and category levels are fitted before the train/test
    split unless `prepare_on_all` is False.
    """
    spark = df.sparkSession
    label, features = select_label_and_features(df)
    features = [name for name in features if name != key]
    selected_df = select_columns(df, [label, *features, *([key] if key else [])])
    output = OutputFolder(spark, output_path, _COMPARISON_JOB)
    with cached(
        selected_df.withColumn(label, roles.label_as_numeric(df, label))
    ) as cached_df:
        is_labelled = column(label).isin(0, 1)
        n_rows, n_labelled = cached_df.agg(
            F.count("*"), F.count_if(is_labelled)
        ).first()
        if not n_labelled:
            raise ValueError(f"no binary label: column {label!r} holds neither 0 nor 1")

        labelled_df = cached_df.filter(is_labelled)
        assign_splits = partial(
            stratified_split, labelled_df, label, key, strata=(0, 1), name="_split"
        )
        fit_encoder = partial(
            FeatureEncoder.fit, features=features, categorical=categorical
        )
        if prepare_on_all:
            split_df, encoder = run_concurrently(
                spark, assign_splits, partial(fit_encoder, labelled_df)
            )
        else:
            split_df = assign_splits()
            encoder = fit_encoder(split_df.filter(F.col("_split") == "train"))
        train_df, test_df = (
            split_df.filter(F.col("_split") == split) for split in ("train", "test")
        )

        classifier = Classifier(
            label, encoder, fit_models(train_df, label, encoder.terms(train_df))
        )
        comparison = evaluate(classifier, test_df)

    output.write_document(MODEL_DOCUMENT, classifier.to_document())
    reports = {
        "metrics": comparison,
        "coefficients": coefficient_table(spark, classifier.fits),
        "fit_statistics": fit_statistics(spark, classifier.fits),
        "confusion": metrics.confusion_matrix(comparison, ["model"]),
    }
    summary = {
        "label": label,
        "features": encoder.features,
        "labelled_rows": n_labelled,
        "unlabelled_rows": n_rows - n_labelled,
        "problems": {model: fit.problems for model, fit in classifier.fits.items()},
    }
    # Reports are small (at most one row per model and term), so coalesce each to a single file.
    saved_reports = output.write_reports(
        {name: report.coalesce(1) for name, report in reports.items()}
    )
    return finish(output, comparison, summary, saved_reports)


def evaluate(classifier: Classifier, test_df: DataFrame) -> DataFrame:
    """Return one row per model with its confusion counts, metrics and exact AUC on labelled rows."""
    spark = test_df.sparkSession
    label = classifier.label
    fits = classifier.fits
    stack_args = [
        expr for model in fits for expr in (F.lit(model), column(f"{model}_prob"))
    ]
    scores = classifier.predict(test_df).select(
        column(label).alias("label"),
        F.stack(F.lit(len(fits)), *stack_args).alias("model", "score"),
    )
    counts = metrics.confusion_counts_and_auc(scores, "label", "score", ["model"])
    n_features = len(classifier.design.features)
    rows = [
        (
            row.model,
            label,
            n_features,
            fits[row.model].n,
            row.n,
            *(row[name] for name in _METRIC_COLUMNS),
        )
        for row in sorted(metrics.classification_metrics(counts).collect())
    ]
    return create_small_df(spark, rows, _COMPARISON_SCHEMA)


def train_and_save(df: DataFrame, output_path: str) -> JobResult:
    """Fit both models on all labelled rows and save them with their feature encoder."""
    output = OutputFolder(df.sparkSession, output_path, "model training")
    classifier = Classifier.train(df, *select_label_and_features(df))
    output.write_document(MODEL_DOCUMENT, classifier.to_document())
    summary = {
        "problems": {model: fit.problems for model, fit in classifier.fits.items()}
    }
    return finish(output, coefficient_table(df.sparkSession, classifier.fits), summary)


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the classifier from the output folder of `train_and_save` or `compare_models`."""
    return Classifier.from_document(read_document(spark, folder, MODEL_DOCUMENT))
