"""Find subsequences that may still duplicate an earlier document, using only repeated shingles.

A passage starts and ends with a shingle from its source and consists mostly of such shingles.
Such a subsequence is unresolved while it contains a word that no known passage covers. All checks
here use upper bounds on the similarity, so they never prune a passage that would cover a new word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np

from purser.llm.alignment import MAX_GAP
from purser.llm.arrays import lengths_to_offsets, run_offsets, slice_by_weight

if TYPE_CHECKING:
    from purser.llm.passages import PassageRule

CELLS_PER_BATCH = 1 << 14
_ROUNDING_TOLERANCE = 1e-6


class UnresolvedSubsequences:
    """The unresolved subsequences of one document, given the word `spans` of its known passages.

    `shingles` holds three values per repeated shingle: its position, its key, and its count (0 if
    no earlier document contains it).
    """

    def __init__(
        self, shingles: np.ndarray, spans: list | None, rule: PassageRule
    ) -> None:
        self._shingles = shingles.reshape(-1, 3)
        positions, keys, counts = self._shingles.T
        self._rule, self._gain = rule, 1 - rule.similarity
        self._keys, self._counts, is_repeated = np.zeros(
            (3, positions.max() + 1), np.int64
        )
        self._keys[positions], self._counts[positions], is_repeated[positions] = (
            keys,
            counts,
            1,
        )
        is_unreported = np.ones(len(is_repeated) + rule.width - 1, bool)
        for start, end in spans or ():
            is_unreported[start:end] = False
        self._unique = lengths_to_offsets(1 - is_repeated)
        self._unreported = lengths_to_offsets(is_unreported)
        self._stretches = list(self._open(np.flatnonzero(self._counts)))

    def __bool__(self) -> bool:
        return bool(self._stretches)

    def needed_shingles(self) -> np.ndarray:
        """Return the `shingles` in regions that contain an unresolved subsequence.

        The rest can be dropped because a resolved region never becomes unresolved again.
        """
        shared = np.flatnonzero(self._counts)
        positions = self._shingles[:, 0]
        is_gap = np.diff(shared) > MAX_GAP
        region_starts = shared[np.append(True, is_gap)]
        region_ends = shared[np.append(is_gap, True)]
        is_needed = np.zeros(len(self._counts), bool)
        for region in np.searchsorted(
            region_ends, [starts[0] for _, starts, _ in self._stretches]
        ):
            is_needed[region_starts[region] : region_ends[region] + 1] = True
        return self._shingles[is_needed[positions]].ravel()

    def probes(self) -> Iterator[tuple[int, int, int]]:
        """Yield (position, key, count) of probe shingles; every source contains at least one.

        A source contains either a rare shingle of a subsequence, or both endpoints of a subsequence
        that is unresolved on its frequent shingles alone. This holds for any frequency threshold,
        so the threshold that generates the fewest candidate pairs is used.
        """
        for shared, *probe_sets in self._stretches:
            counts = self._counts[shared]
            freq_bins = np.log2(counts) // 2
            for threshold in np.unique(freq_bins)[:-1]:
                rare, frequent_regions = shared[freq_bins <= threshold], list(
                    self._open(shared[freq_bins > threshold])
                )
                probe_sets += [
                    np.concatenate(
                        [rare, *(region[side] for region in frequent_regions)]
                    )
                    for side in (1, 2)
                ]
            best = min(probe_sets, key=lambda probe_set: self._counts[probe_set].sum())
            yield from zip(
                best.tolist(), self._keys[best].tolist(), self._counts[best].tolist()
            )

    def may_come_from(
        self,
        sources: np.ndarray,
        contains_keys: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return a mask of the sources whose keys could match an unresolved subsequence.

        `contains_keys(sources, keys)` returns a membership matrix with one row per source and one
        column per key.
        """
        is_candidate = np.zeros(len(sources), bool)
        for shared, _, _ in self._stretches:
            keys = self._keys[shared]
            pending = np.flatnonzero(~is_candidate)
            penalty = self._rule.similarity * (_previous_occurrences(keys) < 0)
            for rows in slice_by_weight(
                np.full(len(pending), len(shared)), CELLS_PER_BATCH
            ):
                batch = pending[rows]
                has_key = contains_keys(sources[batch], keys)
                score_before, score_after = self._balances(
                    shared, np.where(has_key, self._gain, -penalty)
                )
                is_start = (
                    self._best_ends(shared, np.where(has_key, score_after, -np.inf))
                    >= score_before
                )
                is_candidate[batch] |= (is_start & has_key).any(axis=1)
        return is_candidate

    def _open(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the positions, starts and ends of the unresolved subsequences in each region.

        A region is a run of shared shingle positions at most `MAX_GAP` apart.
        """
        offsets = run_offsets(
            np.cumsum(np.diff(positions, prepend=positions[:1]) > MAX_GAP)
        )
        region_starts = positions[offsets[:-1]]
        region_ends = positions[offsets[1:] - 1]
        has_unreported = (
            self._unreported[region_ends + self._rule.width]
            > self._unreported[region_starts]
        )
        for region in np.flatnonzero(
            has_unreported & (region_ends + 1 - region_starts >= self._rule.span)
        ):
            shared = positions[offsets[region] : offsets[region + 1]]
            score_before, score_after = self._balances(
                shared, np.full((1, len(shared)), self._gain)
            )
            starts = (self._best_ends(shared, score_after) >= score_before)[0]
            nearest_ends = self._nearest_ends(shared)
            previous = _previous_occurrences(self._keys[shared])
            if np.mean(previous >= 0) > self._gain:
                starts, ends = self._recounted(shared, starts, nearest_ends, previous)
            else:
                prefix_min = np.append(np.inf, np.minimum.accumulate(score_before[0]))
                ends = (
                    score_after[0]
                    >= prefix_min[
                        np.searchsorted(nearest_ends, np.arange(len(shared)), "right")
                    ]
                )
            starts, ends = shared[starts], shared[ends]
            if len(starts):
                yield shared[(starts[0] <= shared) & (shared <= ends[-1])], starts, ends

    def _recounted(
        self,
        shared: np.ndarray,
        starts: np.ndarray,
        nearest_ends: np.ndarray,
        previous: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end masks under a slower, tighter bound that counts distinct shingles."""
        ends = np.zeros(len(shared), bool)
        penalty = self._rule.similarity * self._unique[shared]
        candidates = np.flatnonzero(starts)
        for batch in slice_by_weight(len(shared) - candidates, CELLS_PER_BATCH):
            start = candidates[batch, None]
            suffix = slice(candidates[batch.start], len(shared))
            end = np.arange(suffix.start, suffix.stop)
            gain = self._gain * ((previous[suffix] < start) & (start <= end)).cumsum(
                axis=1
            )
            is_valid = (
                gain >= penalty[suffix] - (penalty[start] + _ROUNDING_TOLERANCE)
            ) & (nearest_ends[start] <= end)
            starts[candidates[batch]] = is_valid.any(axis=1)
            ends[suffix] |= is_valid.any(axis=0)
        return starts, ends

    def _balances(
        self, shared: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative score before and after each position.

        The score at the end of a passage is never lower than at its start.
        """
        score_after = (
            gains.cumsum(axis=1) - self._rule.similarity * self._unique[shared]
        )
        return score_after - gains, score_after + _ROUNDING_TOLERANCE

    def _best_ends(self, shared: np.ndarray, score_after: np.ndarray) -> np.ndarray:
        """Return, for each start, the maximum cumulative score over its valid ends."""
        suffix_max = np.full((len(score_after), len(shared) + 1), -np.inf)
        suffix_max[:, :-1] = np.maximum.accumulate(score_after[:, ::-1], axis=1)[
            :, ::-1
        ]
        return suffix_max[:, self._nearest_ends(shared)]

    def _nearest_ends(self, shared: np.ndarray) -> np.ndarray:
        """Return each start's first end that meets the minimum length and covers an unreported word."""
        unreported_counts = self._unreported
        return np.maximum(
            np.searchsorted(shared, shared + self._rule.span - 1),
            np.searchsorted(
                unreported_counts[shared + self._rule.width],
                unreported_counts[shared],
                "right",
            ),
        )


def _previous_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's previous occurrence, or -1 if there is none."""
    order = np.argsort(keys, kind="stable")
    previous = np.full(len(keys), -1)
    is_duplicate = keys[order[1:]] == keys[order[:-1]]
    previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous
