"""Clean a table using a recipe of per-column rules.

The rules run in a fixed order, which affects the results. Missing values are imputed first, so
medians include invalid values and modes are computed before typo correction. Then typos are
corrected, rows with invalid values are dropped or repaired, and outliers are optionally clipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.columns import (
    all_present,
    any_of,
    column,
    observed,
    require_columns,
)
from purser.operators.duplicates import drop_duplicates
from purser.operators.frequencies import get_modes, count_frequencies
from purser.operators.impute import fill_missing, medians, modes
from purser.operators.invalid import repair_by_group_mean, fit_valid_means
from purser.operators.joins import Lookup
from purser.operators.outliers import Fences, fit_fences, winsorize
from purser.operators.relational import cast_columns, assert_rows
from purser.operators.spelling import (
    DEFAULT_CUTOFF,
    Vocabularies,
    apply_corrections,
    find_corrections,
    correct_typos_stateless,
)
from purser.runtime import checkpoint, run_concurrently
from purser.sources.output import OutputFolder, has_document, read_document

log = logging.getLogger(__name__)

_LEARNED_DIR = "learned"


@dataclass(frozen=True)
class CleaningRecipe:
    """Configuration of the cleaning rules to apply to each column.

    `repair_negative` maps a column to its grouping keys. Negative values in that column are
    replaced with the mean of the group's valid values.
    """

    fill_median: Sequence[str] = ()
    fill_mode: Sequence[str] = ()
    vocabularies: Vocabularies = field(default_factory=dict)
    cutoff: float = DEFAULT_CUTOFF
    drop_negative: Sequence[str] = ()
    repair_negative: Mapping[str, Sequence[str]] = field(default_factory=dict)
    clip: Sequence[str] = ()

    @property
    def spelled(self) -> list[str]:
        """The columns whose typos are corrected."""
        return list(self.vocabularies)

    @property
    def group_keys(self) -> list[str]:
        """The grouping keys used to repair negative values."""
        return [key for keys in self.repair_negative.values() for key in keys]

    @property
    def columns(self) -> list[str]:
        """All columns referenced by any rule."""
        fill_and_typo_cols = [*self.fill_median, *self.fill_mode, *self.vocabularies]
        range_rule_cols = [
            *self.drop_negative,
            *self.repair_negative,
            *self.group_keys,
            *self.clip,
        ]
        return list(dict.fromkeys(fill_and_typo_cols + range_rule_cols))

    def only(self, *columns: str) -> CleaningRecipe:
        """Return a recipe restricted to these columns, so a report fits only what it needs."""
        return replace(
            self,
            fill_median=[name for name in self.fill_median if name in columns],
            fill_mode=[name for name in self.fill_mode if name in columns],
            vocabularies={
                n: words for n, words in self.vocabularies.items() if n in columns
            },
            drop_negative=[name for name in self.drop_negative if name in columns],
            repair_negative={
                n: keys for n, keys in self.repair_negative.items() if n in columns
            },
            clip=[name for name in self.clip if name in columns],
        )


@dataclass(frozen=True)
class Cleaner:
    """A recipe with fill values and group means fitted on one table, reusable on others."""

    recipe: CleaningRecipe
    fills: Mapping[str, Any]
    means: Mapping[str, Lookup]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Median-imputed columns are cast to double."""
        cast_df = cast_columns(df, dict.fromkeys(self.recipe.fill_median, "double"))
        return fill_missing(cast_df, self.fills)

    def is_impossible(self) -> Column:
        """Return a non-null predicate that is true for the invalid rows the recipe drops."""
        return any_of(
            column(name) < 0 for name in self.recipe.drop_negative
        ).eqNullSafe(True)

    def repair(self, df: DataFrame) -> DataFrame:
        """Replace negative values with the fitted mean of their group."""
        for name, means in self.means.items():
            keys = self.recipe.repair_negative[name]
            df = repair_by_group_mean(df, name, keys, means).drop(f"{name}_repaired")
        return df

    def clean(self, df: DataFrame, corrections: Lookup | None = None) -> DataFrame:
        """Apply all rules except clipping. Supports streaming when `corrections` is None."""
        recipe = self.recipe
        valid_df = self.fill(df).filter(~self.is_impossible())
        if corrections is None:
            return self.repair(
                correct_typos_stateless(valid_df, recipe.vocabularies, recipe.cutoff)
            )
        return self.repair(apply_corrections(valid_df, corrections, recipe.spelled))

    def verified(self, cleaned_df: DataFrame) -> DataFrame:
        """Add a lazy assertion that fails on evaluation if missing or invalid values remain."""
        is_valid = all_present(cleaned_df, self.fills) & ~self.is_impossible()
        return assert_rows(
            cleaned_df, is_valid, "a gap or an impossible value remains after cleaning"
        )

    def save(self, output: OutputFolder) -> None:
        """Write the fitted values to `learned/`. Fill values go last and mark the save complete."""
        for name, means in self.means.items():
            output.write_table(f"{_LEARNED_DIR}/{name}_means", means.table)
        output.write_document(f"{_LEARNED_DIR}/fills", dict(self.fills))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, recipe: CleaningRecipe
    ) -> Cleaner | None:
        """Load a saved cleaner from a job's output folder, or return None if there is none."""
        if not has_document(spark, folder, f"{_LEARNED_DIR}/fills"):
            return None
        means = {
            name: Lookup.of(spark.read.parquet(f"{folder}/{_LEARNED_DIR}/{name}_means"))
            for name in recipe.repair_negative
        }
        return cls(recipe, read_document(spark, folder, f"{_LEARNED_DIR}/fills"), means)


class CleaningStages:
    """Fit a cleaner on a table and expose each cleaning stage as a lazy view of that table.

    `counts` holds the `count_frequencies` result for the categorical columns and any `also_count`
    columns, which share one scan. It is None if only modes were needed.
    """

    def __init__(
        self, source: DataFrame, recipe: CleaningRecipe, also_count: Sequence[str] = ()
    ) -> None:
        require_columns(source, recipe.columns)
        self.source, self.recipe = source, recipe
        median_fills, (mode_fills, self._corrections, self.counts) = run_concurrently(
            source.sparkSession,
            lambda: medians(source, recipe.fill_median),
            lambda: self._study_text(also_count),
        )
        self.cleaner = Cleaner(recipe, {**median_fills, **mode_fills}, {})
        for name in {*recipe.fill_median, *recipe.fill_mode} - set(self.cleaner.fills):
            log.warning("column %s has no value to fill its gaps with", name)

        if recipe.repair_negative:
            df = self._numbers()
            means = {
                n: fit_valid_means(df, n, keys)
                for n, keys in recipe.repair_negative.items()
            }
            self.cleaner = replace(self.cleaner, means=means)

    @cached_property
    def filled(self) -> DataFrame:
        """All source rows after imputation, with no other rules applied."""
        return self.cleaner.fill(self.source)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The imputed rows, with typos corrected and invalid values dropped or repaired."""
        return self.cleaner.clean(self.source, self._corrections)

    @cached_property
    def fences(self) -> dict[str, Fences]:
        """The outlier fences fitted on the cleaned rows."""
        return fit_fences(self._numbers(), self.recipe.clip)

    @cached_property
    def clipped(self) -> DataFrame:
        """The cleaned rows, with outliers clipped to their fences."""
        return winsorize(self.cleaned, self.fences)

    def deduplicated(self, key: str) -> DataFrame:
        """Deduplicate the clipped rows on the recipe's columns, keeping the smallest `key`."""
        return drop_duplicates(self.clipped, self.recipe.columns, key)

    def by_stage(
        self,
        summary_fn: Callable[[DataFrame, list[str]], DataFrame],
        columns: Sequence[str],
        stages: Sequence[str] = ("raw", "filled", "cleaned", "clipped"),
    ) -> DataFrame:
        """Compute a numeric summary, such as `describe`, with one row per column and `stage`.

        Each stage's values are copied to columns named "<stage> <name>", so stages share scans.
        """

        def add_snapshot(df: DataFrame, stage: str, condition: Column) -> DataFrame:
            return df.withColumns(
                {f"{stage} {n}": F.when(condition, column(n)) for n in columns}
            )

        cleaner = self.cleaner
        all_rows = F.lit(True)
        is_valid = F.col("_kept")
        wide_df = add_snapshot(self.source, "raw", all_rows)
        wide_df = add_snapshot(cleaner.fill(wide_df), "filled", all_rows)
        wide_df = apply_corrections(
            wide_df, self._corrections, list(self._key_vocabularies)
        )
        wide_df = wide_df.withColumn("_kept", ~cleaner.is_impossible())
        wide_df = add_snapshot(cleaner.repair(wide_df), "cleaned", is_valid)
        wide_df = add_snapshot(winsorize(wide_df, self.fences), "clipped", is_valid)

        summary_df = summary_fn(
            wide_df, [f"{stage} {name}" for stage in stages for name in columns]
        )
        parts = F.split("column_name", " ", 2)
        return summary_df.select(parts[0].alias("stage"), "*").withColumn(
            "column_name", parts[1]
        )

    def audit(self) -> DataFrame:
        """Report `rows_in`, `rows_out` and `cells_changed` for each `stage` through deduplication.

        Changes are tracked in per-row counter columns, so the report needs only one scan.
        """
        recipe = self.recipe
        cleaner = self.cleaner
        columns = self.recipe.columns
        fix_typos = partial(
            apply_corrections, corrections=self._corrections, columns=recipe.spelled
        )
        df = count_changes(self.source, columns, cleaner.fill, "_imputed")
        df = count_changes(df, columns, fix_typos, "_respelled")
        df = df.withColumn("_kept", ~cleaner.is_impossible())
        df = count_changes(df, columns, cleaner.repair, "_repaired")
        df = count_changes(
            df, columns, partial(winsorize, fences=self.fences), "_clipped"
        )

        counter_cols = ["_imputed", "_respelled", "_repaired", "_clipped"]
        distinct_df = df.groupBy("_kept", *map(column, columns)).agg(
            F.count("*").alias("_rows"),
            *(F.sum(name).alias(name) for name in counter_cols),
        )

        def sum_where(name: str, condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

        all_rows = F.lit(True)
        is_valid = F.col("_kept")
        zero = F.lit(0).cast("long")
        n_total = sum_where("_rows", all_rows)
        n_valid = sum_where("_rows", is_valid)
        drop_stage = "_".join(["negative", *recipe.drop_negative])
        repair_stage = "_".join([*recipe.repair_negative, "repair"])
        stage_metrics = {
            "impute": (n_total, n_total, sum_where("_imputed", all_rows)),
            "spelling": (n_total, n_total, sum_where("_respelled", all_rows)),
            drop_stage: (n_total, n_valid, zero),
            repair_stage: (n_valid, n_valid, sum_where("_repaired", is_valid)),
            "clip": (n_valid, n_valid, sum_where("_clipped", is_valid)),
            "duplicates": (n_valid, F.count_if(is_valid), zero),
        }
        entries = F.array(
            *(
                F.struct(F.lit(stage), *counts)
                for stage, counts in stage_metrics.items()
            )
        )
        report_df = distinct_df.agg(entries.alias("entries")).select(
            F.inline("entries")
        )
        return report_df.toDF("stage", "rows_in", "rows_out", "cells_changed")

    def _study_text(
        self, also_count: Sequence[str]
    ) -> tuple[dict[str, Any], Lookup | None, DataFrame | None]:
        """Compute modes and typo corrections from one frequency count of categorical columns."""
        recipe = self.recipe
        if not (recipe.vocabularies or also_count):
            return modes(self.source, recipe.fill_mode), None, None
        columns = list(
            dict.fromkeys([*recipe.fill_mode, *recipe.vocabularies, *also_count])
        )
        counts_df = checkpoint(count_frequencies(self.source, columns))
        column_modes, corrections = run_concurrently(
            counts_df.sparkSession,
            lambda: get_modes(counts_df),
            lambda: find_corrections(counts_df, recipe.vocabularies, recipe.cutoff),
        )
        mode_fills = {
            name: column_modes[name]
            for name in recipe.fill_mode
            if name in column_modes
        }
        return mode_fills, corrections, counts_df

    @property
    def _key_vocabularies(self) -> Vocabularies:
        """The vocabularies of the repair grouping keys, the only ones affecting numeric values."""
        return self.recipe.only(*self.recipe.group_keys).vocabularies

    def _numbers(self) -> DataFrame:
        """Apply the cleaner as fitted so far, skipping typo joins that affect no numeric values."""
        recipe = replace(self.recipe, vocabularies=self._key_vocabularies)
        return replace(self.cleaner, recipe=recipe).clean(
            self.source, self._corrections
        )


def count_changes(
    df: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    counter_col: str,
) -> DataFrame:
    """Apply `transform` and record the number of values it changed per row in `counter_col`."""
    snapshot_cols = {
        f"_before{i}": observed(df, name) for i, name in enumerate(columns)
    }
    change_flags = [
        ~F.col(old).eqNullSafe(column(name))
        for old, name in zip(snapshot_cols, columns)
    ]
    result_df = transform(df.withColumns(snapshot_cols))
    return result_df.withColumn(
        counter_col, sum(flag.cast("int") for flag in change_flags)
    ).drop(*snapshot_cols)
