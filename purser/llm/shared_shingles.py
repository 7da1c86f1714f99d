"""Find all occurrences of repeated shingles in a corpus and store them bucketed by key."""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.arrays import concat_ranges, run_offsets
from purser.llm.bundles import BundleCodec, Records, assign_buckets, take_records
from purser.llm.exchange import Exchange, estimate_task_count
from purser.llm.frames import Workspace, salted_join
from purser.llm.sieve import KeyFrequencyFilter

if TYPE_CHECKING:
    from purser.llm.passages import PassageRule

SHINGLES_PER_TASK = 200_000
# A shingle with at least this many occurrences is a hot key and is salted across several tasks.
FREQUENT_USES = 1 << 15

OCCURRENCES = BundleCodec(
    key="<i8", doc_id="<i8", place="<i4", count="<i8", first="<i8"
)
_SHINGLE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("place", "<i4")])


@dataclass(frozen=True)
class SharedShingles:
    """Bucketed occurrences of repeated shingles.

    Holds `size` `OCCURRENCES` records, each with its key's `count` and lowest doc id (`first`).
    """

    bundles: DataFrame
    buckets: int
    size: int

    @classmethod
    def of(
        cls, texts: DataFrame, expected: int, rule: PassageRule, workspace: Workspace
    ) -> SharedShingles:
        """Find the repeated shingles in `texts`, which has about `expected` shingles in total."""
        buckets = estimate_task_count(texts.sparkSession, _SHINGLE, expected)
        max_count = FREQUENT_USES

        def extract_shingles(chunk: pa.RecordBatch) -> np.ndarray:
            keys, offsets = rule.shingles(chunk["text"])
            records = np.empty(len(keys), _SHINGLE)
            records["key"], records["place"] = keys, concat_ranges(0, np.diff(offsets))
            records["doc_id"] = chunk["doc_id"].to_numpy().repeat(np.diff(offsets))
            return records

        def pack_occurrences(
            shingles: np.ndarray, counts: np.ndarray
        ) -> pa.RecordBatch:
            records = {
                name: np.ascontiguousarray(shingles[name]) for name in _SHINGLE.names
            }
            keys = records["key"].view(np.int64)
            key_offsets = run_offsets(records["key"])
            first_doc_ids = np.minimum.reduceat(
                records["doc_id"], key_offsets[:-1]
            ).repeat(np.diff(key_offsets))
            records |= {"key": keys, "count": counts, "first": first_doc_ids}
            # Hot keys go to an overflow bucket until all their occurrences have been counted.
            bucket_ids = np.where(
                counts < max_count, _range_partition(keys, buckets), buckets
            )
            return OCCURRENCES.pack(records, bucket_ids).to_batches()[0]

        def assign_salted_buckets(records: Records) -> np.ndarray:
            salts = assign_buckets(
                records["doc_id"], _salt_counts(records["count"], buckets)
            )
            return (_range_partition(records["key"], buckets) + salts) % buckets

        key_filter = KeyFrequencyFilter(
            Exchange(_SHINGLE, itemgetter("key"), buckets), max_count
        )
        bundles = workspace.stage(
            key_filter.repeated(
                texts, extract_shingles, pack_occurrences, OCCURRENCES.schema
            )
        )
        is_overflow = F.col("bucket") == buckets
        size, has_overflow = bundles.agg(F.sum("size"), F.max(is_overflow)).first()
        if has_overflow:
            rows = OCCURRENCES.to_rows(bundles.filter(is_overflow)).drop(
                "count", "first"
            )
            counts = rows.groupBy("key").agg(F.min("doc_id"), F.count("*"))
            counts = workspace.stage(counts.toDF("key", "first", "count"))
            counts = counts.withColumn("uses", F.col("count"))
            rows = salted_join(rows, counts, "key", "doc_id", SHINGLES_PER_TASK)
            bundles = bundles.filter(~is_overflow).union(
                workspace.stage(OCCURRENCES.from_rows(rows, assign_salted_buckets))
            )
        return cls(bundles, buckets, size or 0)


def replicate_to_buckets(records: Records, buckets: int) -> tuple[Records, np.ndarray]:
    """Replicate each record to every bucket that holds its key; return the copies and bucket ids.

    Records must have a `key` and that key's `count`.
    """
    n_salts = _salt_counts(records["count"], buckets)
    records = take_records(records, np.arange(len(n_salts)).repeat(n_salts))
    return (
        records,
        (_range_partition(records["key"], buckets) + concat_ranges(0, n_salts))
        % buckets,
    )


def _range_partition(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign keys to buckets by range, so that sorted keys fill whole bundles."""
    return (keys.view(np.uint64) >> np.uint64(32)).view(np.int64) * buckets >> 32


def _salt_counts(counts: np.ndarray, buckets: int) -> np.ndarray:
    return np.minimum(counts // FREQUENT_USES + 1, buckets)
