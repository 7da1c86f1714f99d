"""Exploratory data analysis (EDA) job for the labelled passenger data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser import manifest
from purser.manifest import CONTINUOUS_COLUMNS, LABEL
from purser.operators import distributions, profile, significance
from purser.operators.frequencies import by_level
from purser.operators.outliers import log_transform
from purser.operators.relational import (
    NUMERIC,
    select_by_type,
    select_columns,
    union_all,
)
from purser.operators.summaries import rate_aggregates
from purser.plans.passengers import (
    with_age_group,
    with_family_features,
    with_name_parts,
)
from purser.plans.result import JobResult, finish
from purser.runtime import cached, run_concurrently
from purser.sources.output import OutputFolder

NUMERIC_VARIABLES = (*manifest.NUMERIC_COLUMNS, "familysize", "log_fare")
CATEGORICAL_VARIABLES = (
    "pclass",
    "sex",
    "embarked",
    "agegroup",
    "familysize",
    "isalone",
    "title",
)


class _ReportSection(NamedTuple):
    """One section of the report. `variable` and `item` identify each of its rows."""

    name: str
    build: Callable[[], DataFrame]
    variable: Column
    item: str | None = None


def explore(passengers: DataFrame, output_path: str) -> JobResult:
    """Write a long-format table (`section`, `variable`, `item`, `statistic`, `value`) to `report/`.

    The sections are: `missing` and `summary` per variable; `survival` per category, which also
    feeds the count charts; `histogram`, `density` and `boxplot` for age and fare; and the
    `anova`, `chi_square` (against survival) and `correlation` tests. Age group, family size,
    travelling alone, title and log fare are derived first and analysed like the source columns.
    """
    output = OutputFolder(passengers.sparkSession, output_path, "exploration")
    enriched_df = with_name_parts(
        with_family_features(with_age_group(log_transform(passengers, ["fare"])))
    )
    with cached(
        select_columns(
            enriched_df, list(dict.fromkeys(NUMERIC_VARIABLES + CATEGORICAL_VARIABLES))
        )
    ) as df:
        n_rows = df.count()
        builders = (
            partial(_unpivot_section, section)
            for section in _build_sections(passengers, df)
        )
        report_df = output.write_table(
            "report", union_all(*run_concurrently(df.sparkSession, *builders))
        )
    return finish(
        output, report_df, {"rows": n_rows, "columns": len(passengers.columns)}
    )


def _build_sections(raw_df: DataFrame, df: DataFrame) -> list[_ReportSection]:
    name = F.col("column_name")
    survival_aggs = rate_aggregates(F.col(LABEL), manifest.SURVIVAL_COLUMNS)
    group_cols = (LABEL, "pclass", *manifest.CATEGORY_COLUMNS)
    anova = partial(significance.anova_oneway, df, CONTINUOUS_COLUMNS, group_cols)
    correlation = partial(significance.correlation_matrix, df, NUMERIC_VARIABLES)
    sections = [
        _ReportSection("missing", partial(profile.missing_percent, raw_df), name),
        _ReportSection(
            "summary", partial(profile.describe, df, NUMERIC_VARIABLES), name
        ),
        _ReportSection(
            "survival",
            partial(by_level, df, CATEGORICAL_VARIABLES, *survival_aggs),
            name,
            "value",
        ),
        _ReportSection(
            "boxplot",
            partial(distributions.boxplot_stats, df, CONTINUOUS_COLUMNS),
            name,
        ),
        _ReportSection("anova", anova, F.col("value_column"), "group_column"),
        _ReportSection(
            "chi_square",
            partial(significance.chi_square, df, CATEGORICAL_VARIABLES, LABEL),
            name,
        ),
        _ReportSection("correlation", correlation, F.col("column_a"), "column_b"),
    ]
    for variable in CONTINUOUS_COLUMNS:
        histogram = partial(distributions.histogram, df, variable)
        density = partial(distributions.kernel_density, df, variable)
        sections.append(
            _ReportSection("histogram", histogram, F.lit(variable), "bin_no")
        )
        sections.append(_ReportSection("density", density, F.lit(variable), "point_no"))
    return sections


def _unpivot_section(section: _ReportSection) -> DataFrame:
    section_df = section.build()
    metric_cols = [
        name
        for name in select_by_type(section_df, NUMERIC).columns
        if name != section.item
    ]
    item = F.col(section.item) if section.item else F.lit(None)
    wide_df = section_df.select(
        F.lit(section.name).alias("section"),
        section.variable.alias("variable"),
        item.cast("string").alias("item"),
        *(F.col(name).cast("double") for name in metric_cols),
    )
    return wide_df.unpivot(
        ["section", "variable", "item"], metric_cols, "statistic", "value"
    )
