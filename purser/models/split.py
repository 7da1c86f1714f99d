"""A seeded, stratified train/test split with an exact test set size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import any_of, column, observed
from purser.operators.duplicates import number_duplicates
from purser.operators.joins import Lookup
from purser.operators.quantiles import compute_order_statistics
from purser.operators.ranking import number_rows
from purser.runtime import checkpoint

TEST_SHARE = 0.2
SEED = 42

# Up to this many strata, cut-offs are computed together, one column each. Above it, use one sort.
FEW_STRATA = 16


def stratified_split(
    df: DataFrame,
    label: str,
    key: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    strata: Sequence[Any] | None = None,
    name: str = "split",
) -> DataFrame:
    """Add a column that is `test` on exactly ceil(test_share * n) rows and `train` on the rest.

    Each row gets a seeded hash, and the smallest hashes in each stratum form the test set. The
    cut-off is an order statistic, so the split does not depend on partitioning or row order. Pass a
    unique `key` to avoid the shuffle that numbers duplicate rows, and `strata` (all label values in
    ascending order) to avoid the scan that finds them.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"test_share must lie strictly between 0 and 1, not {test_share}"
        )
    if key is None:
        rows = number_duplicates(df, "_copy_no")
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = [
            expr for c in rows.columns for expr in (column(c).isNull(), column(c))
        ]
    else:
        rows, hash_inputs = df, [column(key)]
    row_hash = F.xxhash64(F.lit(seed), *hash_inputs)

    stratum = observed(df, label)
    if not strata:
        label_rows = rows.select(stratum).distinct().take(FEW_STRATA + 1)
        strata = sorted(
            (value for value, in label_rows), key=lambda value: (value is None, value)
        )
    if len(strata) <= FEW_STRATA:
        stratum_hashes = [
            F.when(stratum.eqNullSafe(value), row_hash) for value in strata or [None]
        ]
        is_test = _is_test_row(rows, stratum_hashes, test_share)
    else:
        rows = _compute_cutoffs_by_sort(rows, stratum, row_hash, test_share).join(
            rows, {"stratum": stratum}
        )
        is_test = row_hash <= F.col("_cutoff")
    split_label = F.when(is_test, "test").otherwise("train")
    return rows.withColumn(name, split_label).drop("_copy_no", "_cutoff")


def allocate_test_quotas(sizes: Sequence[int], test_share: float) -> list[int]:
    """Allocate ceil(test_share * n) test rows across the strata by the largest remainder method."""
    total = sum(sizes)
    n_test = math.ceil(Fraction(str(test_share)) * total)
    shares = [divmod(size * n_test, max(total, 1)) for size in sizes]
    n_remaining = n_test - sum(base_quota for base_quota, _ in shares)
    rounded_up = sorted(range(len(sizes)), key=lambda i: -shares[i][1])[:n_remaining]
    return [base_quota + (i in rounded_up) for i, (base_quota, _) in enumerate(shares)]


def _is_test_row(
    rows: DataFrame, stratum_hashes: Sequence[Column], test_share: float
) -> Column:
    """Return a predicate that is true for test rows, given one hash column per stratum."""

    def get_cutoff_ranks(sizes: list[int]) -> list[list[int]]:
        return [
            [quota - 1] if quota else []
            for quota in allocate_test_quotas(sizes, test_share)
        ]

    cutoffs = compute_order_statistics(
        rows, stratum_hashes, [test_share], get_cutoff_ranks
    )
    return any_of(
        row_hash <= cutoff
        for row_hash, stats in zip(stratum_hashes, cutoffs)
        for cutoff in stats.values.values()
    )


def _compute_cutoffs_by_sort(
    rows: DataFrame, stratum: Column, row_hash: Column, test_share: float
) -> Lookup:
    """Return a lookup of the largest test-set hash in each `stratum`.

    Uses the same allocation as `allocate_test_quotas`, without collecting the quotas to the driver.
    """
    hashes_df = rows.select(stratum.alias("stratum"), row_hash.alias("_cutoff"))
    ranked_df = number_rows(
        hashes_df, [F.col("stratum"), F.col("_cutoff")], {"rank": ["stratum"]}, 1
    )
    sizes_df = checkpoint(hashes_df.groupBy("stratum").count())
    total = sizes_df.agg(F.sum("count")).first()[0] or 1
    numerator = (
        f"CAST(count AS decimal(19)) * {math.ceil(Fraction(str(test_share)) * total)}"
    )
    shares_df = sizes_df.selectExpr(
        "stratum", f"{numerator} div {total} AS whole", f"{numerator} % {total} AS rest"
    )
    n_remaining = int(shares_df.agg(F.sum("rest")).first()[0] or 0) // total
    shares_df = number_rows(
        shares_df, [F.desc("rest"), F.asc_nulls_last("stratum")], {"turn": []}
    )
    quota = F.col("whole") + (F.col("turn") < n_remaining).cast("int")
    cutoff_ranks = Lookup.of(shares_df.select("stratum", quota.alias("rank")))
    cutoffs_df = cutoff_ranks.join(
        ranked_df, {name: F.col(name) for name in ("stratum", "rank")}, "inner"
    )
    return Lookup.of(cutoffs_df.drop("rank"))
