"""Individual cleaning steps, each applied independently to the raw manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import nan_to_null
from purser.manifest import (
    ANALYSIS_COLUMNS,
    CATEGORY_COLUMNS,
    CONTINUOUS_COLUMNS,
    KEY,
    NUMERIC_COLUMNS,
    SHIP,
)
from purser.operators import (
    duplicates,
    impute,
    invalid,
    iterative,
    outliers,
    relational,
    spelling,
)
from purser.operators.frequencies import count_frequencies
from purser.plans import studies
from purser.queries.profiling import RANK_ERROR
from purser.sources.tables import load

QUESTIONNAIRE_NUMBERS = (
    "age",
    "nights",
    "distance_km",
    "luggage_kg",
    "onboard_spend",
    "earlier_trips",
    "comfort",
    "complaints",
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric manifest column with its exact median."""
    return impute.impute_median(
        _load_passengers(spark, data_dir, *NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sex and port values with each column's mode."""
    return impute.impute_mode(
        _load_passengers(spark, data_dir, *CATEGORY_COLUMNS), CATEGORY_COLUMNS
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median by class and sex, and record each value's source."""
    group_keys = ["pclass", "sex"]
    passengers = _load_passengers(spark, data_dir, "age", *group_keys)
    return impute.impute_group_median(passengers, "age", group_keys).drop(*group_keys)


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the manifest's numeric columns by regressing each one on the others."""
    numeric_df = _load_passengers(spark, data_dir, *NUMERIC_COLUMNS)
    return iterative.impute_iterative(numeric_df, NUMERIC_COLUMNS)


def impute_iterative_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace iterative imputation's convergence on the survey, where missingness is correlated."""
    survey = load(spark, data_dir, "passenger_survey")
    return iterative.IterativeImputer.fit(survey, QUESTIONNAIRE_NUMBERS).trace(spark)


def compare_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of median and iterative imputation on the age distribution."""
    return studies.compare_imputations(
        load(spark, data_dir, "passengers"), "age", NUMERIC_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any analysis column, as an alternative to imputation."""
    passengers = _load_passengers(spark, data_dir, *ANALYSIS_COLUMNS)
    return relational.drop_incomplete(passengers, ANALYSIS_COLUMNS)


def correct_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match sex and port to the closest valid value, leaving unmatched values unchanged."""
    passengers = _load_passengers(spark, data_dir, *CATEGORY_COLUMNS)
    return spelling.correct_typos(
        passengers, manifest.VOCABULARIES, manifest.TYPO_SIMILARITY_CUTOFF
    )


def typo_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sex and port value with its correction and row count."""
    counts = count_frequencies(load(spark, data_dir, "passengers"), CATEGORY_COLUMNS)
    return spelling.build_typo_mapping(
        counts, manifest.VOCABULARIES, manifest.TYPO_SIMILARITY_CUTOFF
    )


def replace_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative ages with null and negative fares with 0, so that no rows are dropped."""

    def is_non_negative(value: Column) -> Column:
        return value >= 0

    df = invalid.replace_invalid(
        _load_passengers(spark, data_dir, "age", "fare"), "age", is_non_negative
    )
    return invalid.replace_invalid(df, "fare", is_non_negative, fill=0.0)


def repair_by_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative fares with the mean valid fare of the passenger's class."""
    passengers = _load_passengers(spark, data_dir, "pclass", "fare")
    repaired = invalid.repair_by_group_mean(passengers, "fare", ["pclass"])
    return repaired.withColumnRenamed("fare_repaired", "repaired")


def flag_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fares and family counts that exceed their review thresholds."""
    thresholds = manifest.FLAG_THRESHOLDS
    return invalid.flag_thresholds(
        _load_passengers(spark, data_dir, *thresholds), thresholds
    ).drop(*thresholds)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences for age and fare, and count the values outside them."""
    return outliers.iqr_bounds(load(spark, data_dir, "passengers"), CONTINUOUS_COLUMNS)


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip age and fare to their IQR fences."""
    passengers = _load_passengers(spark, data_dir, *CONTINUOUS_COLUMNS)
    return outliers.winsorize_iqr(passengers, CONTINUOUS_COLUMNS)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List age and fare outliers, to help distinguish real extremes from data entry errors."""
    return outliers.find_outliers(
        load(spark, data_dir, "passengers"), CONTINUOUS_COLUMNS, KEY
    )


def impute_and_clip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clip fares using approximate quantiles with a rank error of at most 0.1%."""
    fares = nan_to_null(_load_passengers(spark, data_dir, "fare"))
    fares = fares.select(KEY, F.col("fare").alias("raw_fare"), "fare")
    fill_values = impute.medians(fares, ["fare"], RANK_ERROR)
    imputed = impute.fill_missing(fares, fill_values)
    fences = outliers.fit_fences(imputed, ["fare"], RANK_ERROR)
    estimates = {
        "fill_value": fill_values.get("fare"),
        "q1": fences["fare"].q1,
        "q3": fences["fare"].q3,
    }
    estimate_columns = {
        name: F.lit(value).cast("double") for name, value in estimates.items()
    }
    return outliers.winsorize(imputed, fences).withColumns(estimate_columns)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log(1 + fare) to reduce right skew without clipping."""
    return outliers.log_transform(
        nan_to_null(_load_passengers(spark, data_dir, "fare")), ["fare"]
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the analysis columns, returning each group's first row and row count."""
    passengers = _load_passengers(spark, data_dir, *ANALYSIS_COLUMNS, SHIP)
    return duplicates.drop_duplicates(passengers, ANALYSIS_COLUMNS, KEY)


def _load_passengers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return relational.select_columns(
        load(spark, data_dir, "passengers"), [KEY, *columns]
    )
