"""Statistical tests of association. Columns share a single scan and may have any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product, starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from purser.functions.columns import finite_or_null, observed
from purser.functions.numeric import clip
from purser.functions.tails import chi_square_p_value, f_p_value
from purser.operators.frequencies import by_level
from purser.operators.joins import Lookup
from purser.runtime import checkpoint, create_small_df, run_concurrently


def anova_oneway(
    df: DataFrame, values: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Run a one-way ANOVA for each combination of value column and grouping column.

    Each test uses the rows with a finite value and a non-missing group. The F-statistic is null if
    either number of degrees of freedom is below 1 or the within-group variance is zero.
    """

    def build_moments(name: str) -> Column:
        value = finite_or_null(name)
        # Merging partial variances can leave a small rounding error when all values are equal.
        has_variance = F.min(value) < F.max(value)
        return F.struct(
            F.lit(name).alias("value_column"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.when(has_variance, F.var_pop(value)).otherwise(0.0).alias("variance"),
        )

    test_keys = ["value_column", "column_name"]
    n, mean = F.col("n"), F.col("mean")
    level_stats = by_level(
        df, groups, F.array(*map(build_moments, values)).alias("moments")
    )
    level_stats = checkpoint(
        level_stats.select("column_name", F.inline("moments")).filter(n > 0)
    )
    # One row per test, so this is small enough to broadcast.
    grand_means = level_stats.groupBy(*test_keys).agg(
        (F.sum(n * mean) / F.sum(n)).alias("grand_mean")
    )
    sums_of_squares = (
        level_stats.join(F.broadcast(grand_means), test_keys)
        .groupBy(*test_keys)
        .agg(
            F.sum(n).alias("n"),
            F.count("*").alias("k"),
            F.sum(n * (mean - F.col("grand_mean")) ** 2).alias("between"),
            F.sum(n * F.col("variance")).alias("within"),
        )
    )
    sums_by_test = {
        (row.value_column, row.column_name): row for row in sums_of_squares.collect()
    }
    return create_small_df(
        df.sparkSession,
        [(v, g, *_f_test(sums_by_test.get((v, g)))) for v in values for g in groups],
        "value_column string, group_column string, n bigint, df_between bigint, "
        "df_within bigint, f_stat double, p_value double",
    )


def chi_square(df: DataFrame, columns: Sequence[str], against: str) -> DataFrame:
    """Run Pearson's chi-square test of independence between each column and `against`.

    No continuity correction is applied. Within one level of a column, the sum of
    (observed - expected)^2 / expected over all cells equals the sum of observed^2 / expected minus
    the level's row count, so empty cells of the contingency table are never materialised.
    """
    n = F.col("n")
    labelled_df = df.withColumn("_outcome", observed(df, against)).dropna(
        subset="_outcome"
    )
    cell_counts = checkpoint(
        by_level(labelled_df, columns, F.count("*").alias("n"), also_by=["_outcome"])
    )
    join_keys = {name: F.col(name) for name in ("column_name", "_outcome")}
    outcome_totals = Lookup.of(
        cell_counts.groupBy(*join_keys).agg(F.sum(n).alias("outcome_n"))
    )
    level_stats = (
        outcome_totals.join(cell_counts, join_keys)
        .groupBy("column_name", "value")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n / F.col("outcome_n") * n) / F.sum(n)).alias("ratio"),
        )
    )
    sums = level_stats.groupBy("column_name").agg(
        F.sum(n), F.count("*"), F.sum("ratio")
    )
    cardinalities = outcome_totals.table.groupBy("column_name").count()
    sum_rows, cardinality_rows = run_concurrently(
        df.sparkSession, sums.collect, cardinalities.collect
    )

    n_outcomes = dict(cardinality_rows)
    results = dict.fromkeys(columns, (0, 0, None, None))
    for name, n_rows, n_levels, ratio in sum_rows:
        dof = (n_levels - 1) * (n_outcomes[name] - 1)
        chi2 = max(n_rows * (ratio - 1), 0.0) if dof else None
        results[name] = (
            n_rows,
            dof,
            chi2,
            chi_square_p_value(chi2, dof) if dof else None,
        )
    return create_small_df(
        df.sparkSession,
        [(name, *result) for name, result in results.items()],
        "column_name string, n bigint, dof bigint, chi2 double, p_value double",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered column pair over the `n` rows where both are finite.

    Each pair is centred using only those rows, so values in other rows cannot reduce its precision.
    """

    def build_correlation(i: int, j: int) -> Column:
        x, y = (f"if(x{b} IS NULL, NULL, x{a})" for a, b in ((i, j), (j, i)))
        denominator = F.expr(f"sqrt(regr_sxx(x{i}, x{j})) * sqrt(regr_syy(x{i}, x{j}))")
        r = (
            F.lit(1.0)
            if i == j
            else F.try_divide(F.regr_sxy(f"x{i}", f"x{j}"), denominator)
        )
        both_vary = F.expr(f"min({x}) < max({x}) AND min({y}) < max({y})")
        return F.struct(
            F.regr_count(f"x{i}", f"x{j}"), F.when(both_vary, clip(r, -1.0, 1.0))
        )

    finite_df = df.select(
        *(finite_or_null(name).alias(f"x{i}") for i, name in enumerate(columns))
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    matrix = dict.fromkeys(product(columns, repeat=2))
    for (i, j), result in zip(
        pairs, finite_df.agg(*starmap(build_correlation, pairs)).first()
    ):
        matrix[columns[i], columns[j]] = matrix[columns[j], columns[i]] = result
    return create_small_df(
        df.sparkSession,
        [(*pair, *result) for pair, result in matrix.items()],
        "column_a string, column_b string, n bigint, r double",
    )


def _f_test(sums: Row | None) -> tuple[int, int, int, float | None, float | None]:
    n, k = (sums.n, sums.k) if sums else (0, 0)
    df_between, df_within = k - 1, n - k
    if df_between < 1 or df_within < 1 or not sums.within:
        return n, df_between, df_within, None, None
    f_stat = (sums.between / df_between) / (sums.within / df_within)
    return n, df_between, df_within, f_stat, f_p_value(f_stat, df_between, df_within)
