"""Exact-match fallback for duplicate passages that do not appear in any hub document.

Pairing a window with two hubs misses a passage if both contain its min-hash in a different context.
An exact duplicate still falls in a shared window under every hash function, which is true of few
subsequences. These candidates are grouped by their full content and paired with the first document
in each group. Subsequences already known to duplicate an earlier one are excluded: they need no
source document and cannot be the first in a group.
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.arrays import (
    distinct,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from purser.llm.bundles import (
    BundleCodec,
    choose_bucket_count,
    group_by_bucket,
    count_records,
    hash_partitioner,
)
from purser.llm.exchange import Exchange, estimate_task_count
from purser.llm.frames import Workspace, filter_by_keys, salted_join
from purser.llm.sieve import KeyFrequencyFilter, record_rows
from purser.llm.words import WHITESPACE_LOWER_TABLE, WordBatch

SUBSEQUENCES_PER_TASK = 200_000

_SUBSEQUENCE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("reported", "?")]
)
_WINDOW_CODEC = BundleCodec(
    doc_id="<i8", function="<i2", centre="<i4", before="<i4", after="<i4"
)
_INTERVAL_CODEC = BundleCodec(doc_id="<i8", kind="<i2", low="<i4", high="<i4")
# Sentinel interval kinds. Window intervals use the index of their hash function as the kind.
_REPORTED, _COPIED = -1, -2


def find_residual_ranges(
    windows: DataFrame, passages: DataFrame, min_words: int, span: int, n_hashes: int
) -> DataFrame:
    """Find each document's start ranges for subsequences that may repeat but are not known copies.

    The `stretches` column is a flattened list of triples: the first start offset, the exclusive end
    of the start offsets, and 1 if a row in `passages` covers these subsequences. `size` is the
    number of start offsets. `windows` must contain materialized bundles.
    """

    def intersect_intervals(window_table: pa.Table, known_table: pa.Table) -> pa.Table:
        ids, hash_idx, centre, before, after = _WINDOW_CODEC.unpack(
            window_table
        ).values()
        window_intervals = ids, hash_idx, centre - before, centre + after + 2 - span
        ids, *intervals = map(
            np.append, window_intervals, _INTERVAL_CODEC.unpack(known_table).values()
        )
        ids, row_idx = np.unique(ids, return_inverse=True)
        row_idx, ranges = _sweep_intervals(row_idx, *intervals, n_hashes)
        offsets = run_offsets(row_idx)
        sizes = np.add.reduceat(ranges[:, 1] - ranges[:, 0], offsets[:-1])
        range_lists = to_lists(ranges.astype(np.int32).ravel(), 3 * offsets)
        return pa.table(
            {
                "doc_id": ids[row_idx[offsets[:-1]]],
                "stretches": range_lists,
                "size": sizes,
            }
        )

    reported = passages.select(
        "doc_id", F.lit(_REPORTED), "start", F.col("end") + 1 - min_words
    )
    equal_runs = passages.select("doc_id", F.explode("equal_runs").alias("run"))
    run = F.col("run")
    copied = equal_runs.select("doc_id", F.lit(_COPIED), run[0], run[1] + 1 - span)
    known_intervals = reported.union(copied).toDF("doc_id", "kind", "low", "high")
    n_buckets = choose_bucket_count(windows, count_records(windows))
    grouped_windows = group_by_bucket(
        _WINDOW_CODEC.from_bundles(windows, hash_partitioner("doc_id", n_buckets)),
        n_buckets,
    )
    known_intervals = group_by_bucket(
        _INTERVAL_CODEC.from_rows(
            known_intervals, hash_partitioner("doc_id", n_buckets)
        ),
        n_buckets,
    )
    schema = "doc_id long, stretches array<int>, size long"
    return grouped_windows.cogroup(known_intervals).applyInArrow(
        intersect_intervals, schema
    )


def find_residual_pairs(
    ranges: DataFrame, texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Pair each unreported subsequence in the materialized `ranges` with its first occurrence.

    Returns `doc_id`, the earlier document as `hub`, and the start offsets in both as `anchors`.
    """

    def extract_subsequences(chunk: pa.RecordBatch) -> np.ndarray:
        keys, key_offsets = WordBatch.of(
            chunk["text"], WHITESPACE_LOWER_TABLE
        ).shingles(min_words)
        values, offsets = from_lists(chunk["stretches"])
        row_idx, (low, high, reported) = (
            offsets_to_row_indices(offsets // 3),
            values.reshape(-1, 3).T,
        )
        # Rows with the same id share their ranges, so a range may extend past the end of a text.
        sizes = np.maximum(np.minimum(high, np.diff(key_offsets)[row_idx]) - low, 0)
        row_idx = row_idx.repeat(sizes)
        starts = concat_ranges(low, sizes)
        records = np.empty(len(row_idx), _SUBSEQUENCE_DTYPE)
        records["key"], records["start"] = keys[key_offsets[row_idx] + starts], starts
        records["doc_id"] = chunk["doc_id"].to_numpy()[row_idx]
        records["reported"] = reported.repeat(sizes)
        return records

    n_subsequences = ranges.agg(F.sum("size")).first()[0] or 0
    n_tasks = estimate_task_count(
        texts.sparkSession, _SUBSEQUENCE_DTYPE, n_subsequences
    )
    key_filter = KeyFrequencyFilter(
        Exchange(_SUBSEQUENCE_DTYPE, itemgetter("key"), n_tasks), ceiling=2
    )
    texts = filter_by_keys(texts, ranges.select("doc_id"), "semi").join(
        ranges, "doc_id"
    )
    schema = "key long, doc_id long, start int, reported boolean"
    duplicates = workspace.stage(
        key_filter.repeated(texts, extract_subsequences, record_rows, schema)
    )

    is_unreported = ~F.col("reported")
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    groups = duplicates.groupBy("key").agg(
        first_occurrence, F.count_if(is_unreported).alias("uses")
    )
    groups = workspace.stage(groups.filter("uses > 0"))
    pairs = salted_join(
        duplicates.filter(is_unreported), groups, "key", "doc_id", SUBSEQUENCES_PER_TASK
    )
    anchors = F.flatten(F.sort_array(F.collect_list(F.array("start", "first.start"))))
    cross_doc_pairs = pairs.filter("first.doc_id < doc_id")
    return cross_doc_pairs.groupBy("doc_id", F.col("first.doc_id").alias("hub")).agg(
        anchors.alias("anchors")
    )


def _sweep_intervals(
    row_idx: np.ndarray,
    kind: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    n_hashes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and triples for the non-copied ranges covered by every hash function."""
    low, high = row_idx << 32 | low, row_idx << 32 | high
    endpoints = distinct(np.concatenate([low, high]))

    def is_covered_by(target_kind: int) -> np.ndarray:
        starts, ends = (np.sort(bounds[kind == target_kind]) for bounds in (low, high))
        return np.searchsorted(starts, endpoints, "right") > np.searchsorted(
            ends, endpoints, "right"
        )

    selected = np.flatnonzero(
        np.all([~is_covered_by(_COPIED), *map(is_covered_by, range(n_hashes))], axis=0)
    )
    row_idx, positions = np.divmod(endpoints, 1 << 32)
    return row_idx[selected], np.stack(
        [
            positions[selected],
            positions[selected + 1],
            is_covered_by(_REPORTED)[selected],
        ],
        axis=1,
    )
