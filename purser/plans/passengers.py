"""Cleaning recipe, derived features and standard reports for a passenger manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser import manifest
from purser.functions import people
from purser.functions.columns import observed
from purser.functions.numeric import percentage
from purser.manifest import AGE_GROUPS, LABEL, SURVIVAL_COLUMNS
from purser.operators.joins import Lookup, lookup_join, build_name_lookup
from purser.operators.relational import filter_equals
from purser.operators.summaries import (
    outcome_rate_by_bin,
    rate_aggregates,
    stat_aggregates,
    summarise,
)
from purser.plans.cleaning import CleaningRecipe

PASSENGER_RECIPE = CleaningRecipe(
    fill_median=manifest.NUMERIC_COLUMNS,
    fill_mode=manifest.CATEGORY_COLUMNS,
    vocabularies=manifest.VOCABULARIES,
    cutoff=manifest.TYPO_SIMILARITY_CUTOFF,
    drop_negative=("age",),
    repair_negative={"fare": ("pclass",)},
    clip=manifest.CONTINUOUS_COLUMNS,
)


def nullify_negative_values(df: DataFrame) -> DataFrame:
    """Replace negative ages and fares with null."""
    values = {name: observed(df, name) for name in manifest.CONTINUOUS_COLUMNS}
    return df.withColumns(
        {name: F.when(value >= 0, value) for name, value in values.items()}
    )


def with_age_group(df: DataFrame) -> DataFrame:
    """Add `agegroup` and its sort key `agegroup_no`."""
    age = F.col("age")
    return df.withColumns(
        {"agegroup": AGE_GROUPS.label(age), "agegroup_no": AGE_GROUPS.number(age)}
    )


def with_family_features(df: DataFrame) -> DataFrame:
    """Add `familysize` and `isalone`."""
    size = people.family_size(F.col("sibsp"), F.col("parch"))
    return df.withColumns({"familysize": size, "isalone": people.is_alone(size)})


def with_name_parts(df: DataFrame) -> DataFrame:
    """Add `surname` and `title`."""
    name = F.col("name")
    return df.withColumns(
        {"surname": people.surname(name), "title": people.title(name)}
    )


def build_weather_lookup(weather: DataFrame, *extra_columns: str) -> Lookup:
    """Build a lookup of each sailing's weather and any `extra_columns`, keyed by ship name."""
    return build_name_lookup(
        weather, manifest.SHIP_NAME, [*extra_columns, *manifest.WEATHER_COLUMNS]
    )


def enrich(cleaned_df: DataFrame, weather_lookup: Lookup) -> DataFrame:
    """Add the age group and join the ship's weather."""
    return lookup_join(with_age_group(cleaned_df), manifest.SHIP, weather_lookup)


def class_and_sex_report(df: DataFrame) -> DataFrame:
    """Summarise survival, age and fare by class and sex, excluding unrecognised `sex` values."""
    return summarise(
        filter_equals(df, "sex", *manifest.SEXES),
        ["pclass", "sex"],
        *rate_aggregates(F.zeroifnull(LABEL), SURVIVAL_COLUMNS),
        *stat_aggregates(df, "age", "mean", "min", "max"),
        *stat_aggregates(df, "fare", "mean", "std"),
    )


def age_group_report(df: DataFrame) -> DataFrame:
    """Summarise survival by age group and class, including empty groups."""
    df = df.withColumn(LABEL, F.zeroifnull(LABEL))
    rates_df = outcome_rate_by_bin(
        df, "age", AGE_GROUPS, ["pclass"], LABEL, SURVIVAL_COLUMNS
    )
    renamed_df = rates_df.withColumnsRenamed(
        {"bin": "agegroup", "bin_no": "agegroup_no"}
    )
    return renamed_df.select("agegroup_no", "agegroup", "pclass", *SURVIVAL_COLUMNS)


def weather_report(passengers: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise survival and mean temperature by weather and class.

    Passengers are pre-aggregated by ship and class, so only those counts are joined to the weather.
    """
    counts_df = passengers.groupBy(manifest.SHIP, "pclass").agg(
        F.count("*").alias("n"), *rate_aggregates(F.col(LABEL), SURVIVAL_COLUMNS)
    )
    temperature = F.col("temperaturamedia")
    total = F.sum("total")
    survivors = F.sum("survivors")
    n_with_temperature = F.sum(F.when(temperature.isNotNull(), F.col("n")))
    return summarise(
        lookup_join(counts_df, manifest.SHIP, build_weather_lookup(weather), "inner"),
        ["clima", "pclass"],
        total.alias("total"),
        survivors.alias("survivors"),
        percentage(survivors, total).alias("survival_pct"),
        (F.sum(temperature * F.col("n")) / n_with_temperature).alias(
            "mean_temperature"
        ),
    )


def flow_comparison_report(clipped_df: DataFrame) -> DataFrame:
    """Compare survival by class and sex before and after deduplication (the `strict_` columns)."""
    df = filter_equals(clipped_df, "sex", *manifest.SEXES)
    weight, survived = F.col("count"), F.col(LABEL)
    return summarise(
        df.groupBy(*manifest.ANALYSIS_COLUMNS).count(),
        ["pclass", "sex"],
        F.sum(weight).alias("total"),
        percentage(F.sum(weight * survived), F.sum(weight)).alias("survival_pct"),
        F.count("*").alias("strict_total"),
        percentage(F.sum(survived), F.count("*")).alias("strict_survival_pct"),
    )
