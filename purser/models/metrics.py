"""Evaluation metrics for binary classification.

Every metric uses the rows whose label is 0 or 1 and whose score is not missing. It returns one
result per group of the `by` columns, or a single overall result if `by` is empty.

Where a metric accepts `each`, the groups are further broken down by each of those columns
separately, reported as `group_column` and a non-null string `group_value`. A `weight` column
holds frequency weights: the number of observations each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.functions.columns import column, is_present
from purser.models.roles import label_as_numeric, labelled_rows
from purser.models.score_ranges import BREAKDOWN_COLUMNS, compute_auc_parts
from purser.operators.joins import Lookup
from purser.runtime import checkpoint

THRESHOLD = 0.5

# The four cells of a confusion matrix as (actual, predicted).
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_SCORE_DIGITS = 3


def predict_class(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at least `threshold`, else 0; null if it is null or NaN."""
    return (F.nanvl(probability, F.lit(None)) >= threshold).cast("int")


def confusion_counts(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    expected: bool = False,
    each: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `tn`, `fp`, `fn` and `tp`, and optionally the `expected` number of positives."""
    cell_index = F.col("_positive") * 2 + predict_class(F.col("_score"), threshold)
    agg_exprs = {
        name: F.coalesce(
            F.sum(F.when(cell_index == 2 * a + p, F.col("_rows"))), F.lit(0)
        )
        for name, (a, p) in CELLS.items()
    }
    agg_exprs |= (
        {"expected": F.sum(F.col("_score") * F.col("_rows"))} if expected else {}
    )
    grouped = _scored(df, label, score, by, each, weight).groupBy(
        *map(column, [*by, *each])
    )
    counts_df = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    if not each:
        return counts_df
    counts_df = counts_df.unpivot(
        [*map(column, by), *agg_exprs], [*map(column, each)], *BREAKDOWN_COLUMNS
    )
    grouped = counts_df.dropna(subset="group_value").groupBy(
        *map(column, by), *BREAKDOWN_COLUMNS
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in agg_exprs))


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot `confusion_counts` into four rows of `actual`, `predicted` and `n`, keeping zeros."""
    cells = [
        F.struct(
            F.lit(a).alias("actual"),
            F.lit(p).alias("predicted"),
            F.col(name).alias("n"),
        )
        for name, (a, p) in CELLS.items()
    ]
    return counts_df.select(*map(column, by), F.inline(F.array(*cells)))


def classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add `n`, accuracy, precision, recall and F1 to `confusion_counts`; 0 where undefined."""
    tn, fp, fn, tp = map(F.col, CELLS)
    n = tn + fp + fn + tp

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    return counts_df.withColumns(
        {
            "n": n,
            "accuracy": safe_divide(tn + tp, n),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    each: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc`.

    Tied pairs count as half, and the AUC is null if only one class is present.

    Counts per distinct score are range-partitioned. Concordant pairs are counted within each
    partition, and cross-partition pairs are derived from the partition totals. All `each`
    breakdowns share one sort of the unaggregated rows, so it is best to pre-aggregate duplicate
    rows into a `weight`.
    """
    scored_df = _scored(df, label, score, by, each, weight)
    if each:
        return _auc_from_parts(
            compute_auc_parts(scored_df, by, each), [*by, *BREAKDOWN_COLUMNS]
        )
    return _exact_auc(scored_df, by)


def confusion_counts_and_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute the `roc_auc` and `confusion_counts` columns from one aggregation by score."""
    predicted = predict_class(F.col("_score"), threshold)
    counts_by_label = F.col("_negatives"), F.col("_positives")
    cells = {
        name: F.when(predicted == p, counts_by_label[a])
        for name, (a, p) in CELLS.items()
    }
    return _exact_auc(_scored(df, label, score, by), by, **cells)


def roc_auc_approx(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate `roc_auc` to within `tolerance`, usually in one scan and without ranking scores.

    Scores are grouped into narrow buckets, and only pairs within a bucket can be misordered, which
    bounds the error. Groups whose error bound exceeds `tolerance` fall back to the exact AUC.
    """
    group_cols = [column(name) for name in by]
    scored_df = _scored(df, label, score, by)
    positives = F.sum("_positive")
    negatives = F.count_if(F.col("_positive") == 0)
    tie_credit = positives * (negatives / 2)
    buckets_df = scored_df.groupBy(*group_cols, _score_bucket(F.col("_score"))).agg(
        F.min("_score").alias("_part"),
        positives.alias("_positives"),
        negatives.alias("_negatives"),
        tie_credit.alias("_wins"),
        F.when(F.min("_score") < F.max("_score"), tie_credit)
        .otherwise(0.0)
        .alias("_doubt"),
    )
    approx_df = checkpoint(
        _auc_from_parts(buckets_df, by, F.sum("_doubt").alias("_doubt"))
    )

    max_error = F.col("n_positive") * tolerance * F.col("n_negative")
    exceeds_tolerance = F.coalesce(F.col("_doubt") > max_error, F.lit(False))
    if approx_df.filter(exceeds_tolerance).isEmpty():
        return approx_df.drop("_doubt")
    if by:
        fallback_groups = Lookup.of(
            approx_df.filter(exceeds_tolerance).select(*group_cols)
        )
        scored_df = fallback_groups.join(scored_df, dict(zip(by, group_cols)), "inner")
    return (
        approx_df.filter(~exceeds_tolerance)
        .drop("_doubt")
        .union(_exact_auc(scored_df, by))
    )


def _scored(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    each: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    return (
        labelled_rows(df, label)
        .filter(is_present(df, score))
        .select(
            *map(column, by),
            *(column(name).cast("string").alias(name) for name in each),
            label_as_numeric(df, label).cast("int").alias("_positive"),
            column(score).cast("double").alias("_score"),
            (F.zeroifnull(column(weight)) if weight else F.lit(1))
            .cast("long")
            .alias("_rows"),
        )
    )


def _score_bucket(score: Column) -> Column:
    """Bucket scores: one bucket per three-significant-digit value and per interval between two.

    Most ties come from rounded scores, which add no error when they have their own bucket.
    """
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(score))) - (_SCORE_DIGITS - 1.0))
    significand = F.try_divide(score, unit).cast("float")
    return F.nanvl((F.floor(significand) + F.ceil(significand)) * unit, score)


def _exact_auc(
    scored_df: DataFrame, by: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Compute the exact AUC, and sum each of `extra_counts` over the counts per distinct score."""
    group_cols = [column(name) for name in by]
    positives = F.col("_positives")
    negatives = F.col("_negatives")
    counts_df = scored_df.groupBy(*group_cols, "_score").agg(
        F.sum(F.col("_positive") * F.col("_rows")).alias("_positives"),
        F.sum((1 - F.col("_positive")) * F.col("_rows")).alias("_negatives"),
    )
    ranged_df = counts_df.repartitionByRange(*group_cols, "_score").withColumn(
        "_part", F.spark_partition_id()
    )
    window = Window.partitionBy(*group_cols, "_part").orderBy("_score")
    negatives_below = (
        F.sum(negatives).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - negatives / 2
    )
    by_partition = ranged_df.withColumn("_wins", positives * negatives_below).groupBy(
        *group_cols, "_part"
    )
    partition_aggs = [
        F.sum(name).alias(name) for name in ("_positives", "_negatives", "_wins")
    ]
    partition_aggs += [F.sum(expr).alias(name) for name, expr in extra_counts.items()]
    extra_aggs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in extra_counts
    )
    return _auc_from_parts(by_partition.agg(*partition_aggs), by, *extra_aggs)


def _auc_from_parts(
    parts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the AUC from partial aggregates, one row per score range, ordered by `_part`.

    Each group's ranges are collected into one array, so their number must be small.
    """

    def accumulate(acc: Column, part: Column) -> Column:
        return F.struct(
            (acc["below"] + part["_negatives"]).alias("below"),
            (acc["wins"] + part["_positives"] * acc["below"]).alias("wins"),
        )

    sorted_parts = F.sort_array(
        F.collect_list(F.struct("_part", "_positives", "_negatives"))
    )
    initial = F.struct(F.lit(0.0).alias("below"), F.lit(0.0).alias("wins"))
    u_statistic = (
        F.sum("_wins") + F.aggregate(sorted_parts, initial, accumulate)["wins"]
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    return parts.groupBy(*map(column, by)).agg(
        F.coalesce(positives, F.lit(0)).alias("n_positive"),
        F.coalesce(negatives, F.lit(0)).alias("n_negative"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
        *extra_aggs,
    )
