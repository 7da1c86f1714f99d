"""Basic transformations of the raw tables: select, filter, cast, aggregate and sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import nan_to_null
from purser.manifest import ANALYSIS_COLUMNS, KEY, SHIP
from purser.operators import relational, summaries
from purser.plans.passengers import with_age_group
from purser.sources.tables import load


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the manifest's identifier and ship columns, which do not predict survival."""
    columns_to_drop = [*manifest.IDENTIFIER_COLUMNS, SHIP]
    return relational.drop_columns(_load_passengers(spark, data_dir), columns_to_drop)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each passenger's ship and ticket, the columns needed to trace a booking."""
    return relational.select_columns(
        _load_passengers(spark, data_dir), [KEY, SHIP, "ticket"]
    )


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the export columns from the study table in order, skipping any that are absent."""
    study = nan_to_null(load(spark, data_dir, "study_passengers"))
    return relational.select_existing(study, manifest.EXPORT_COLUMNS)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the manifest's numeric columns, which are eligible for median imputation."""
    return relational.select_by_type(
        _load_passengers(spark, data_dir), relational.NUMERIC
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast survey columns for modelling: `seasick` to 0 or 1, `comfort` to a categorical string."""
    survey = load(spark, data_dir, "passenger_survey").select(KEY, "seasick", "comfort")
    return relational.cast_columns(survey, {"seasick": "int", "comfort": "string"})


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers whose age is present and non-negative."""
    ages = load(spark, data_dir, "passengers").select(KEY, "age")
    return relational.filter_range(ages, "age", lowest=0)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers whose sex is exactly `female` before typo correction."""
    passengers = _load_passengers(spark, data_dir).select(KEY, *ANALYSIS_COLUMNS)
    return relational.filter_equals(passengers, "sex", "female")


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the sign of negative fares in classes 1 to 3, leaving refund entries unchanged."""
    fares = _load_passengers(spark, data_dir).select(KEY, "pclass", "fare")
    has_sign_error = F.col("pclass").isin(1, 2, 3) & (F.col("fare") < 0)
    return relational.update_where(fares, has_sign_error, "fare", -F.col("fare"))


def group_mean_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean valid fare per class, which is used to replace negative fares."""
    passengers = _load_passengers(spark, data_dir)
    return summaries.group_mean_where(
        passengers, F.col("fare") >= 0, ["pclass"], "fare"
    )


def group_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum distance travelled per trip purpose."""
    survey = load(spark, data_dir, "passenger_survey")
    return summaries.group_range_stats(survey, ["trip_purpose"], "distance_km")


def group_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of onboard spend per trip purpose."""
    survey = load(spark, data_dir, "passenger_survey")
    return summaries.group_spread_stats(survey, ["trip_purpose"], "onboard_spend")


def outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebooking rate by comfort rating and seasickness."""
    survey = load(spark, data_dir, "passenger_survey")
    return summaries.outcome_rate(survey, ["comfort", "seasick"], "rebooked")


def outcome_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebooking rate by age group and trip purpose, including empty combinations."""
    survey = load(spark, data_dir, "passenger_survey")
    bins = manifest.AGE_GROUPS
    return summaries.outcome_rate_by_bin(
        survey, "age", bins, ["trip_purpose"], "rebooked"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort passengers by age group (youngest first, not by label), then by class and ID."""
    binned_df = with_age_group(_load_passengers(spark, data_dir))
    sorted_df = relational.sort_rows(binned_df, ["agegroup_no", "pclass", KEY])
    return sorted_df.select("agegroup", "pclass", KEY)


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(load(spark, data_dir, "passengers"))
