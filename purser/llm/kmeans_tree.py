"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree where node `i` has centroid `centres[i]` and children `children[i]`; 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 7
    ) -> KMeansTree:
        """Fit a tree by splitting nodes with over `leaf_rows` sample rows, unless all are equal."""
        rng = np.random.default_rng(seed)
        centres, node_rows, children = (
            [sample.mean(axis=0)],
            [np.arange(len(sample))],
            [],
        )
        while len(children) < len(node_rows):
            rows, first_child = node_rows[len(children)], len(node_rows)
            if len(rows) > leaf_rows:
                n_clusters = min(branching, -(-len(rows) // leaf_rows))
                labels = _run_kmeans(sample[rows], n_clusters, rng)
                if len(unique_labels := np.unique(labels)) > 1:
                    node_rows += [rows[labels == label] for label in unique_labels]
                    centres += [
                        sample[indices].mean(axis=0)
                        for indices in node_rows[first_child:]
                    ]
            children.append(range(first_child, len(node_rows)))
        return cls(np.array(centres), children)

    @property
    def n_leaves(self) -> int:
        """The number of leaf nodes."""
        return sum(not nodes for nodes in self.children)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if nodes := self.children[node]:
                nearest = _nearest_centres(
                    vectors[rows], self.centres[nodes.start : nodes.stop]
                )
                stack += [
                    (nodes[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, backtracking to the nearest skipped branch."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while nodes := self.children[node]:
                distances = ((self.centres[nodes.start : nodes.stop] - query) ** 2).sum(
                    axis=1
                )
                (_, node), *siblings = sorted(zip(distances.tolist(), nodes))
                for sibling in siblings:
                    heapq.heappush(heap, sibling)
            yield node


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    vectors = vectors - centres[0]
    centres = centres - centres[0]
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label, using Lloyd's algorithm with distinct initial centres."""
    candidates = np.unique(
        vectors[rng.permutation(len(vectors))[: 32 * n_clusters]], axis=0
    )
    centres = rng.permutation(candidates)[:n_clusters]
    for _ in range(LLOYD_ITERATIONS):
        labels = _nearest_centres(vectors, centres)
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels
