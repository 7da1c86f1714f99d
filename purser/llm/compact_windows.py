"""Compact windows (Peng, Wang and Deng 2023): all subsequences of a text, grouped by min-hash.

A node of the Cartesian tree over a text's token hashes is a compact window: every subsequence that
lies between its `left` and `right` and contains its `centre` has the centre as its min-hash. Only
about `2 n / span` of the `n` nodes are wide enough to contain a subsequence of `span` tokens.
"""

from __future__ import annotations

import numpy as np

from purser.llm.arrays import mix64, generate_odd_multipliers, sliding_reduce

WINDOW = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("function", "<i2"),
        ("centre", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
    ]
)


def compact_windows(
    tokens: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    span: int,
    num_hashes: int,
) -> np.ndarray:
    """Return the `WINDOW` records for a batch of texts under each hash function.

    A window extends `before` tokens to the left of its centre and `after` tokens to the right.
    """
    padded = np.insert(tokens, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    results = []
    for hash_id, multiplier in enumerate(generate_odd_multipliers(num_hashes, seed=2)):
        hashes = (padded * multiplier >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        hashes[sentinels] = 0
        left, centre, right = find_wide_nodes(hashes, span)
        doc_idx = np.searchsorted(sentinels, centre) - 1
        windows = np.empty(len(centre), WINDOW)
        windows["key"], windows["function"] = (
            mix64(padded[centre] + multiplier),
            hash_id,
        )
        windows["doc_id"], windows["centre"] = (
            doc_ids[doc_idx],
            centre - sentinels[doc_idx] - 1,
        )
        windows["before"], windows["after"] = centre - left, right - centre
        results.append(windows)
    return np.concatenate(results)


def find_wide_nodes(
    values: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left end, position and right end of Cartesian tree nodes at least `span` wide.

    Each text must have a zero sentinel on both sides. A node is wide enough if and only if it is
    the minimum of some `span` consecutive values. Its ancestors are wider still, so the top of the
    tree is built from those positions alone. Consecutive equal nodes are merged into the first.
    """
    padding = np.zeros(span - 1, values.dtype)
    minima = sliding_reduce(
        np.minimum, np.concatenate([padding, values, padding]), span
    )
    nodes = np.flatnonzero(values == sliding_reduce(np.maximum, minima, span))
    node_values = values[nodes]
    nodes = nodes[(node_values != np.roll(node_values, 1)) | (node_values == 0)]
    node_values = values[nodes]
    non_sentinels = np.flatnonzero(node_values)
    left, right = (
        nodes[_find_nearest_ancestors(node_values, non_sentinels, step)] - step
        for step in (-1, 1)
    )
    return left, nodes[non_sentinels], right


def _find_nearest_ancestors(
    values: np.ndarray, nodes: np.ndarray, step: int
) -> np.ndarray:
    """Find each node's nearest ancestor in the direction of `step`, using pointer jumping."""
    pointers = np.arange(len(values)) + step
    unresolved = nodes
    while len(
        unresolved := unresolved[values[pointers[unresolved]] >= values[unresolved]]
    ):
        pointers[unresolved] = pointers[pointers[unresolved]]
    return pointers[nodes]


def count_colliding_functions(
    pair_ids: np.ndarray,
    hash_ids: np.ndarray,
    windows_a: np.ndarray,
    windows_b: np.ndarray,
    span: int,
) -> np.ndarray:
    """For each collision, count the hash functions with an overlapping collision (interval join).

    A collision is two windows with the same min-hash in a pair of texts; `windows_a` and
    `windows_b` hold the left, centre and right rows for each side. Two collisions overlap if, in
    both texts, their windows share a subsequence of at least `span` tokens. Each collision is
    joined with the nearest preceding and following collision of every hash function.
    """
    sort_keys = pair_ids << 32 | windows_a[1]
    counts = np.zeros(len(pair_ids), np.int64)
    for hash_id in np.unique(hash_ids):
        candidates = np.flatnonzero(hash_ids == hash_id)
        candidates = candidates[np.argsort(sort_keys[candidates])]
        next_idx = np.searchsorted(sort_keys[candidates], sort_keys)
        has_overlap = np.zeros(len(pair_ids), bool)
        for neighbours in (
            candidates[np.maximum(next_idx - 1, 0)],
            candidates[np.minimum(next_idx, len(candidates) - 1)],
        ):
            has_overlap |= (
                (pair_ids == pair_ids[neighbours])
                & _windows_overlap(windows_a, neighbours, span)
                & _windows_overlap(windows_b, neighbours, span)
            )
        counts += has_overlap
    return counts


def _windows_overlap(
    windows: np.ndarray, neighbours: np.ndarray, span: int
) -> np.ndarray:
    left, last_centre, _ = np.maximum(windows, windows[:, neighbours])
    _, first_centre, right = np.minimum(windows, windows[:, neighbours])
    return (left <= first_centre) & (last_centre <= right) & (right - left + 1 >= span)
