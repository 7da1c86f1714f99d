"""Logit and probit survival model queries: fitting, prediction and holdout evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.manifest import KEY
from purser.models import fit
from purser.models.classifier import Classifier
from purser.plans import modelling, studies, validation
from purser.runtime import make_scratch_path
from purser.sources.tables import load, table_path

_ROLE_COLUMNS = ("target", "n_features")


def compare_binary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logit and probit models of survival on holdout metrics."""
    paths = table_path(data_dir, "study_passengers"), make_scratch_path(spark, "models")
    return modelling.run_comparison(spark, *paths, key=KEY).table.drop(*_ROLE_COLUMNS)


def compare_binary_models_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models with family size, travelling alone and title as additional features."""
    paths = table_path(data_dir, "study_passengers"), make_scratch_path(spark, "models")
    return modelling.run_comparison(spark, *paths, key=KEY, derive=True).table.drop(
        *_ROLE_COLUMNS
    )


def compare_binary_models_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on the survey table, detecting the label and features automatically."""
    paths = table_path(data_dir, "passenger_survey"), make_scratch_path(spark, "models")
    return modelling.run_comparison(spark, *paths).table


def compare_binary_models_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on the combined records of the uploaded CSV files."""
    files_df = load(spark, data_dir, "study_files")
    output_path = make_scratch_path(spark, "models")
    return modelling.compare_models_on_uploads(files_df, output_path).table.drop(
        *_ROLE_COLUMNS
    )


def fit_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logit model on the full study table and return its coefficient table."""
    return fit.coefficient_table(
        spark, _fit_survival_models(spark, data_dir, "logit")
    ).drop("model")


def fit_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probit model on the full study table and return its coefficient table."""
    return fit.coefficient_table(
        spark, _fit_survival_models(spark, data_dir, "probit")
    ).drop("model")


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's goodness of fit on the study table against an intercept-only model."""
    stats_df = fit.fit_statistics(
        spark, _fit_survival_models(spark, data_dir, "logit", "probit")
    )
    return stats_df.drop("iterations", "converged", "problems")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then predict survival probabilities for the manifest."""
    model_path = make_scratch_path(spark, "models")
    modelling.train_and_save(load(spark, data_dir, "study_passengers"), model_path)
    classifier = modelling.load_classifier(spark, model_path)
    predictions_df = classifier.predict(load(spark, data_dir, "passengers"))
    return predictions_df.select(
        KEY, "logit_prob", "logit_class", "probit_prob", "probit_class"
    )


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the study models on the cleaned manifest, overall and by class, sex and ship."""
    input_paths = table_path(data_dir, "study_passengers"), table_path(
        data_dir, "passengers"
    )
    return validation.run_validation(
        spark, *input_paths, make_scratch_path(spark, "validation")
    ).table


def weather_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a likelihood-ratio test of whether weather features improve a model of survival."""
    passengers_df, weather_df = (
        load(spark, data_dir, name) for name in ("passengers", "ship_weather")
    )
    return studies.weather_likelihood_ratio_test(passengers_df, weather_df)


def cleaning_effect_on_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each cleaning level affects one survival model's goodness of fit and ROC AUC."""
    return studies.cleaning_effect_on_model(load(spark, data_dir, "passengers"))


def _fit_survival_models(
    spark: SparkSession, data_dir: str, *links: str
) -> dict[str, fit.FitResult]:
    study_df = load(spark, data_dir, "study_passengers")
    return Classifier.train(
        study_df, *modelling.select_label_and_features(study_df), links
    ).fits
