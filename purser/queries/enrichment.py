"""Manifest enrichment queries: weather lookups, joins by ID and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.manifest import KEY, LABEL, SHIP, SHIP_NAME, SURVIVAL_COLUMNS
from purser.operators import joins, spelling
from purser.operators.relational import head
from purser.operators.summaries import outcome_rate
from purser.plans import passengers
from purser.sources.tables import load


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join passengers to the weather of every sailing of their ship, ignoring name case."""
    passengers_df, weather_df = _load_manifest_and_weather(spark, data_dir)
    lookup_df = passengers.build_weather_lookup(weather_df, "ship_id", SHIP_NAME)
    return joins.lookup_join(passengers_df.select(KEY, SHIP), SHIP, lookup_df)


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the weather join for manual inspection."""
    return head(lookup_join(spark, data_dir), [KEY, "ship_id"]).drop("ship_id")


def lookup_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each weather join key as matched, multiplied (fan-out), unmatched or unused."""
    passengers_df, weather_df = _load_manifest_and_weather(spark, data_dir)
    renames = {"key": "ship_key", "n_rows": "n_passengers", "n_entries": "n_weather"}
    return joins.audit_lookup_join(
        passengers_df, SHIP, weather_df, SHIP_NAME
    ).withColumnsRenamed(renames)


def fuzzy_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join passengers to the most similar ship name in the lookup table to handle misspellings."""
    passengers_df, weather_df = _load_manifest_and_weather(spark, data_dir)
    joined_df = spelling.fuzzy_lookup_join(
        passengers_df, SHIP, weather_df, SHIP_NAME, "ship_id", ["clima"]
    )
    return joined_df.select(KEY, SHIP, "matched_name", "similarity", "ship_id", "clima")


def survival_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival by weather and class to check whether the weather data is informative."""
    return passengers.weather_report(*_load_manifest_and_weather(spark, data_dir))


def attach_by_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the passenger's class and ship to each survey response, joining on passenger ID."""
    survey_df = load(spark, data_dir, "passenger_survey").select(
        KEY, "comfort", "rebooked"
    )
    return joins.attach_by_row_id(
        survey_df, load(spark, data_dir, "passengers"), KEY, ["pclass", SHIP]
    )


def derive_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's age group, family size and travelling-alone flag."""
    df = passengers.with_family_features(
        passengers.with_age_group(load(spark, data_dir, "passengers"))
    )
    return df.select(KEY, "agegroup", "agegroup_no", "familysize", "isalone")


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the surname and title from each passenger's free-text name."""
    df = passengers.with_name_parts(load(spark, data_dir, "passengers"))
    return df.select(KEY, "surname", "title")


def survival_by_title_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival by title and family size, the derived features that the models favour."""
    study_df = load(spark, data_dir, "study_passengers")
    features_df = passengers.with_family_features(passengers.with_name_parts(study_df))
    return outcome_rate(features_df, ["title", "familysize"], LABEL, SURVIVAL_COLUMNS)


def _load_manifest_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "passengers"), load(spark, data_dir, "ship_weather")
