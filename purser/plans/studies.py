"""Sensitivity analyses that measure how cleaning choices affect the data or a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import column, nan_to_null, observed
from purser.manifest import LABEL
from purser.models.design import fit_levels, one_hot
from purser.models.fit import likelihood_ratio_test
from purser.models.metrics import roc_auc
from purser.models.regression import ModelSpec, fit_models
from purser.models.roles import labelled_rows
from purser.operators.impute import medians
from purser.operators.iterative import IterativeImputer
from purser.operators.joins import lookup_join
from purser.operators.profile import aggregate_per_column
from purser.operators.relational import filter_equals, select_columns
from purser.plans.cleaning import CleaningStages
from purser.plans.passengers import PASSENGER_RECIPE, build_weather_lookup
from purser.runtime import create_small_df, staged, run_concurrently


def compare_imputations(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Compare a column's count, mean and standard deviation across imputation methods.

    Returns one row each for `observed` (no imputation), `simple` (median) and `iterative`. The
    iterative imputer is fitted on `columns`, which must include `name`.
    """
    imputer, median = run_concurrently(
        df.sparkSession,
        lambda: IterativeImputer.fit(df, columns),
        lambda: medians(df, [name]).get(name),
    )
    observed_df = df.withColumn("_observed", observed(df, name).cast("double"))
    methods_df = imputer.transform(observed_df).select(
        F.col("_observed").alias("observed"),
        F.coalesce("_observed", F.lit(median)).alias("simple"),
        column(name).cast("double").alias("iterative"),
    )

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            f"mean_{name}": F.avg(value),
            f"std_{name}": F.std(value),
        }

    return aggregate_per_column(
        methods_df, methods_df.columns, build_aggregates
    ).withColumnRenamed("column_name", "method")


def weather_likelihood_ratio_test(
    passengers: DataFrame, weather: DataFrame
) -> DataFrame:
    """Run a likelihood-ratio test for adding weather to a logit model of class, age, fare and sex.

    Only joined passenger-sailing rows with no missing or invalid values are used.
    """
    numeric_columns = ["pclass", "age", "fare"]
    df = nan_to_null(
        labelled_rows(filter_equals(passengers, "sex", *manifest.SEXES), LABEL)
    )
    df = df.filter((F.col("age") >= 0) & (F.col("fare") >= 0))
    joined_df = lookup_join(df, manifest.SHIP, build_weather_lookup(weather), "inner")
    complete_df = joined_df.dropna(subset=[*numeric_columns, *manifest.WEATHER_COLUMNS])
    base_terms = {name: F.col(name) for name in numeric_columns} | one_hot(
        complete_df, {"sex": ["male"]}
    )
    weather_terms = {"temperaturamedia": F.col("temperaturamedia")}
    weather_terms |= one_hot(complete_df, fit_levels(complete_df, ["clima"]))
    specs = {
        "base": ModelSpec("logit", list(base_terms)),
        "weather": ModelSpec("logit"),
    }
    base_fit, full_fit = fit_models(
        complete_df, LABEL, base_terms | weather_terms, specs
    ).values()

    dof = full_fit.df_model - base_fit.df_model
    statistic, p_value = likelihood_ratio_test(
        full_fit.log_likelihood, base_fit.log_likelihood, dof
    )
    return create_small_df(
        passengers.sparkSession,
        [
            (
                full_fit.n,
                base_fit.log_likelihood,
                full_fit.log_likelihood,
                statistic,
                dof,
                p_value,
            )
        ],
        "n bigint, base_log_likelihood double, weather_log_likelihood double, lr_stat double, "
        "dof int, p_value double",
    )


def cleaning_effect_on_model(passengers: DataFrame) -> DataFrame:
    """Compare a logit model's pseudo R-squared and AUC on `filled`, `cleaned` and `strict` data."""
    cleaning = CleaningStages(
        select_columns(passengers, manifest.ANALYSIS_COLUMNS), PASSENGER_RECIPE
    )
    numeric_columns = [
        name
        for name in manifest.NUMERIC_COLUMNS
        if name != LABEL and name in cleaning.cleaner.fills
    ]

    def evaluate_variant(
        variant: str, df: DataFrame
    ) -> tuple[str, int, float | None, float | None]:
        # Hard-code the category levels so that typos in the filled variant do not add terms.
        terms = {name: F.col(name) for name in numeric_columns}
        terms |= one_hot(df, {"sex": ["female"], "embarked": ["Q", "S"]})
        fit = fit_models(df, LABEL, terms, {variant: ModelSpec("logit")})[variant]
        auc = roc_auc(fit.predict(df, terms, "score"), LABEL, "score").first().auc
        return variant, fit.n, fit.pseudo_r2, auc

    spark = passengers.sparkSession
    results = run_concurrently(
        spark,
        lambda: evaluate_variant("filled", cleaning.filled),
        lambda: evaluate_variant("cleaned", cleaning.cleaned),
        lambda: evaluate_variant("strict", staged(cleaning.clipped.distinct())),
    )
    return create_small_df(
        spark, results, "variant string, n bigint, pseudo_r2 double, auc double"
    )
