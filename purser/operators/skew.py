"""Detect data skew by finding the hash buckets that contain hot keys, without per-key counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With N buckets per potential hot key, at most 1 in N infrequent keys hashes to a heavy
# bucket.
_BUCKETS_PER_HOT_KEY = 32


def hash_bucket(keys: Sequence[Column], min_fraction: float) -> Column:
    """Hash a key to a bucket, with enough buckets to detect keys in `min_fraction` of the rows."""
    return F.pmod(
        F.xxhash64(*keys), F.lit(math.ceil(_BUCKETS_PER_HOT_KEY / min_fraction))
    )


def find_heavy_buckets(
    df: DataFrame, min_fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each `_bucket` with at least `min_fraction` of its group, plus `_rows` and `_total`.

    Every hot key falls in one of these buckets, and a group has at most 1 / min_fraction of them,
    so the result is always small enough to broadcast. The number of buckets is fixed, so counting
    them is a small map-side aggregation.
    """
    bucket_counts = df.groupBy(*by, "_bucket").agg(F.count("*").alias("_rows"))
    group_totals = bucket_counts.groupBy(*by).agg(
        F.sum("_rows").alias("_total"),
        F.collect_list(F.struct("_bucket", "_rows")).alias("all"),
    )
    buckets = group_totals.select(*by, "_total", F.inline("all"))
    return buckets.filter(F.col("_rows") / F.col("_total") >= min_fraction)
