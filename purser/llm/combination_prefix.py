"""Prefix-filter signatures from extended prefixes and token combinations (Wang et al. 2016).

Tokens are sorted by ascending frequency and grouped into frequency classes. A rare token is a
signature by itself; in a frequent class a signature combines `k` tokens, so far fewer sets share
it. To limit the number of combinations, each class is hash-partitioned and tokens are only
combined within a partition.

Two sets can share up to `k - 1` tokens in a partition without sharing a signature there, so only
the tokens beyond those count against the mismatches that the threshold allows. The prefix is
extended until that budget is exhausted, which guarantees that similar sets share a signature.
"""

from __future__ import annotations

import numpy as np

from purser.llm.arrays import distinct, mix64, concat_ranges, rank_in_run

# Minimum number of sets a token must occur in to be indexed in pairs and in triples, respectively.
CLASS_COUNTS = (8, 64)


def signatures(
    tokens: np.ndarray, counts: np.ndarray, set_size: int, threshold_pct: int
) -> np.ndarray:
    """Return the signatures of a set of `set_size` tokens, of which `tokens` occur in other sets.

    The partition count depends on the minimum overlap required by the smaller set of a pair,
    rounded down to a power of two, so signatures are generated for every scale a match may have.
    """
    order = np.lexsort((tokens, counts))
    tokens, arity = (
        tokens[order],
        np.searchsorted(CLASS_COUNTS, counts[order], "right") + 1,
    )
    overlap = _min_overlap(set_size, threshold_pct)
    max_misses = len(tokens) - overlap
    log_scales = range(
        _min_overlap(overlap, threshold_pct).bit_length() - 1, overlap.bit_length()
    )
    return distinct(
        np.concatenate(
            [_compute_signatures(tokens, arity, max_misses, 1 << s) for s in log_scales]
        )
    )


def _min_overlap(set_size: int, threshold_pct: int) -> int:
    return -(-set_size * threshold_pct // 100)


def _compute_signatures(
    tokens: np.ndarray, arity: np.ndarray, max_misses: int, scale: int
) -> np.ndarray:
    """Compute signatures with few enough partitions that any `scale` shared tokens produce one."""
    num_partitions = (scale - 1) // (len(CLASS_COUNTS) * np.maximum(arity - 1, 1))
    arity = np.where(num_partitions > 0, arity, 1)
    class_partition = (tokens % np.maximum(num_partitions, 1).astype(np.uint64)).astype(
        np.int64
    )
    partition_ids = np.where(arity > 1, arity * scale + class_partition, 0)
    order = np.argsort(partition_ids, kind="stable")
    costs = np.empty(len(tokens), bool)
    costs[order] = rank_in_run(partition_ids[order]) >= arity[order] - 1
    prefix = order[(np.cumsum(costs) - costs <= max_misses)[order]]
    return _hash_combinations(tokens[prefix], partition_ids[prefix], arity[prefix])


def _hash_combinations(
    tokens: np.ndarray, partition_ids: np.ndarray, arity: np.ndarray
) -> np.ndarray:
    """Hash every combination of `arity` tokens in a partition. `partition_ids` must be sorted."""
    partition_ends = np.searchsorted(partition_ids, partition_ids, "right")
    hashes = tokens
    last_idx = np.arange(len(tokens))
    completed = []
    for num_chosen in range(1, len(CLASS_COUNTS) + 2):
        completed.append(hashes[arity[last_idx] == num_chosen])
        num_extensions = np.where(
            arity[last_idx] > num_chosen, partition_ends[last_idx] - last_idx - 1, 0
        )
        last_idx = concat_ranges(last_idx + 1, num_extensions)
        hashes = mix64(np.repeat(hashes, num_extensions)) + tokens[last_idx]
    return np.concatenate(completed)
