"""Verify candidate passages by seed-and-extend alignment and compute their exact similarity.

Each step is vectorized over all pairs in a batch. Positions are offsets into the whole batch, and
position arrays have two rows: one for each pair's document and one for its hub.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from purser.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
    to_lists,
)

if TYPE_CHECKING:
    from purser.llm.passages import PassageRule

# Limit on the number of tokens an edit may affect before the alignment ends.
MAX_GAP = 24

PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end"], pa.int64())
    | dict.fromkeys(["source_doc_id", "source_start", "source_end", "hub"], pa.int64())
    | {"similarity": pa.float64(), "equal_runs": pa.list_(pa.list_(pa.int32()))}
)

_TOKENS_PER_STEP = 32
# Token counts a gap may skip in each text, smallest total first. Most gaps are among the first few.
_SKIPS = np.split(
    np.array(sorted(np.ndindex(MAX_GAP, MAX_GAP), key=sum)).T, [78], axis=1
)


class Aligner:
    """Align a batch of shingled texts. The `tokens` of text `i` start at `offsets[i]`."""

    def __init__(
        self,
        ids: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        rule: PassageRule,
    ) -> None:
        self._ids = ids
        self._tokens = tokens
        self._offsets = offsets
        self._rule = rule
        padding = np.zeros(_TOKENS_PER_STEP, tokens.dtype)
        self._forward, self._backward = (
            sliding_window_view(np.concatenate([sequence, padding]), _TOKENS_PER_STEP)
            for sequence in (tokens, tokens[::-1])
        )
        keys = self._entries(offsets_to_row_indices(offsets), tokens)
        order = stable_argsort(keys)
        self._fresh = np.zeros(len(tokens), bool)
        first_idx = order[run_offsets(keys[order])[:-1]]
        self._known, self._fresh[first_idx] = keys[first_idx], True
        self._repeats = lengths_to_offsets(~self._fresh)
        # A bitmap of key prefixes rejects most absent keys without a binary search.
        prefix_bits = len(tokens).bit_length() + 3
        self._prefixes = np.zeros(1 << prefix_bits, bool)
        self._shift = np.uint64(64 - prefix_bits)
        self._prefixes[(self._known >> self._shift).view(np.int64)] = True

    def passages(
        self, pairs: np.ndarray, pair_idx: np.ndarray, anchors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the passages shared by text `pairs` as `PASSAGE_SCHEMA` rows, greater id first.

        Each anchor holds a position in both texts of the pair given by `pair_idx`. From each
        anchor, exact-match runs are chained in both directions across small edits. A chain below
        the similarity threshold is split at its weakest gap until its segments pass or are too
        short, so an exact match of the minimum length is always reported.

        The anchors of a pair must be contiguous and are processed in order. An anchor covered by
        an earlier chain is extended only if it starts an exact match of the minimum length that no
        passage contains yet.
        """
        min_length = self._rule.span
        text_starts = self._offsets[pairs]
        text_ends = self._offsets[pairs + 1]
        positions = anchors + text_starts[:, pair_idx]
        valid = np.flatnonzero((positions < text_ends[:, pair_idx]).all(axis=0))
        valid = valid[np.equal(*self._tokens[positions[:, valid]])]
        pair_idx = pair_idx[valid]
        positions = positions[:, valid]
        is_long = np.zeros(len(valid), bool)
        while len(pair_idx):
            seeds = run_offsets(pair_idx)[:-1]
            active = pair_idx[seeds]
            chain_ids, starts, lengths = self._chains(
                positions[:, seeds], text_starts[:, active], text_ends[:, active]
            )
            run_pairs = active[chain_ids]
            ends = starts + lengths
            first_run, last_run, scores = self._similar_parts(
                chain_ids, pairs[:, run_pairs], starts, ends
            )
            if len(first_run):
                yield self._rows(
                    pairs[:, run_pairs[first_run]],
                    starts,
                    ends,
                    first_run,
                    last_run,
                    scores,
                )
            anchor_keys = pair_idx << 32 | positions[0]
            start_keys = run_pairs << 32 | starts[0]
            end_keys = run_pairs << 32 | ends[0]
            pending = ~_in_intervals(
                anchor_keys, start_keys[first_run], end_keys[last_run] - min_length + 1
            )
            pending[seeds] = False
            covered = np.flatnonzero(
                pending & ~is_long & _in_intervals(anchor_keys, start_keys, end_keys)
            )
            pending[covered] = is_long[covered] = self._start_long_runs(
                positions[:, covered], text_ends[:, pair_idx[covered]]
            )
            pair_idx = pair_idx[pending]
            positions = positions[:, pending]
            is_long = is_long[pending]

    def _start_long_runs(
        self, positions: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        min_length = self._rule.span
        is_long = (positions + min_length <= text_ends).all(axis=0)
        is_long[is_long] = np.equal(
            *self._tokens[positions[:, is_long] + min_length - 1]
        )
        is_long[is_long] = (
            _common_prefix_lengths(
                self._forward, positions[:, is_long], positions[:, is_long] + min_length
            )
            == min_length
        )
        return is_long

    def _chains(
        self, positions: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, starts and length of the exact-match runs around each anchor."""
        n_tokens = len(self._tokens)
        n_anchors = positions.shape[1]
        chain_ids, starts, lengths = _runs(self._forward, positions, text_ends)
        back_chain_ids, reversed_starts, back_lengths = _runs(
            self._backward, n_tokens - 1 - positions, n_tokens - text_starts
        )
        back_starts = n_tokens - reversed_starts - back_lengths
        back_lengths[:n_anchors] += lengths[:n_anchors] - 1
        chain_ids = np.concatenate([back_chain_ids, chain_ids[n_anchors:]])
        starts = np.hstack([back_starts, starts[:, n_anchors:]])
        order = np.argsort(chain_ids << 32 | starts[0])
        return (
            chain_ids[order],
            starts[:, order],
            np.append(back_lengths, lengths[n_anchors:])[order],
        )

    def _similar_parts(
        self,
        chain_ids: np.ndarray,
        text_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first run, last run and Jaccard similarity of each passing segment, in order.

        Tokens that occur in only one text give an upper bound on the similarity. The bound is exact
        if those tokens fill all gaps and no token occurs twice.
        """
        lengths = ends[0] - starts[0]
        same_chain = chain_ids[1:] == chain_ids[:-1]
        gaps = (starts[:, 1:] - ends[:, :-1]) * same_chain
        gap_ratios = gaps.sum(axis=0) / np.minimum(lengths[1:], lengths[:-1])
        cum_unmatched = np.stack(
            [*map(self._count_lone, ends[:, :-1], gaps, text_idx[::-1, :-1])]
        )
        cum_matched = lengths_to_offsets(lengths)
        chain_offsets = run_offsets(chain_ids)
        accepted = []
        first_run = chain_offsets[:-1]
        last_run = chain_offsets[1:] - 1
        while len(first_run):
            is_long = (ends[:, last_run] - starts[:, first_run]).min(
                axis=0
            ) >= self._rule.span
            first_run = first_run[is_long]
            last_run = last_run[is_long]
            seg_starts, seg_ends, unmatched = (
                starts[:, first_run],
                ends[:, last_run],
                cum_unmatched[:, last_run] - cum_unmatched[:, first_run],
            )
            max_shared = seg_ends - seg_starts - unmatched
            scores = max_shared.min(axis=0) / (
                max_shared.min(axis=0) + unmatched.sum(axis=0)
            )
            is_exact = (
                max_shared == cum_matched[last_run + 1] - cum_matched[first_run]
            ).all(axis=0)
            is_exact &= self._repeats[seg_ends[0]] == self._repeats[seg_starts[0]]
            to_verify = np.flatnonzero(
                (scores >= self._rule.similarity) & ~is_exact & (first_run < last_run)
            )
            slices = (
                map(slice, *bounds)
                for bounds in zip(seg_starts[:, to_verify], seg_ends[:, to_verify])
            )
            scores[to_verify] = [
                _jaccard(self._tokens[a], self._tokens[b]) for a, b in zip(*slices)
            ]
            is_similar = scores >= self._rule.similarity
            accepted.append(
                (first_run[is_similar], last_run[is_similar], scores[is_similar])
            )
            first_run = first_run[~is_similar]
            last_run = last_run[~is_similar]
            split_idx = _argmax_per_range(gap_ratios, first_run, last_run)
            first_run = np.append(first_run, split_idx + 1)
            last_run = np.append(split_idx, last_run)
        first_run, last_run, scores = map(np.concatenate, zip(*accepted))
        order = np.argsort(first_run)
        return first_run[order], last_run[order], scores[order]

    def _count_lone(
        self, gap_starts: np.ndarray, gap_sizes: np.ndarray, other_idx: np.ndarray
    ) -> np.ndarray:
        """Return a cumulative count, per gap, of the distinct tokens absent from the other text."""
        positions = concat_ranges(gap_starts, gap_sizes)
        keys = self._entries(other_idx.repeat(gap_sizes), self._tokens[positions])
        prefix_hit = self._prefixes[(keys >> self._shift).view(np.int64)]
        is_absent, keys = ~prefix_hit, keys[prefix_hit]
        is_absent[prefix_hit] = (
            self._known.take(self._known.searchsorted(keys), mode="clip") != keys
        )
        return lengths_to_offsets(is_absent & self._fresh[positions])[
            lengths_to_offsets(gap_sizes)
        ]

    def _entries(self, text_idx: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Pack text index and token into one key. Collisions only loosen the similarity bound."""
        text_bits = np.uint64(len(self._ids).bit_length())
        return (
            text_idx.view(np.uint64) << np.uint64(64) - text_bits | tokens >> text_bits
        )

    def _rows(
        self,
        text_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        first_run: np.ndarray,
        last_run: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        ids = self._ids[text_idx]
        text_starts = self._offsets[text_idx]
        word_bounds = (
            starts[:, first_run] - text_starts,
            ends[:, last_run] - text_starts + self._rule.width - 1,
        )
        spans = np.stack([ids, *word_bounds])
        doc_side = ids.argmax(axis=0)
        row_idx = np.arange(len(first_run))
        run_idx = concat_ranges(first_run, last_run + 1 - first_run)
        run_rows = row_idx.repeat(last_run + 1 - first_run)
        is_long = ends[0, run_idx] - starts[0, run_idx] >= self._rule.span
        run_idx, run_rows, run_side = (
            run_idx[is_long],
            run_rows[is_long],
            doc_side[run_rows[is_long]],
        )
        equal_runs = (
            np.stack([starts[run_side, run_idx], ends[run_side, run_idx]])
            - text_starts[run_side, run_rows]
        )
        equal_runs = to_lists(
            equal_runs.T.astype(np.int32).ravel(), 2 * np.arange(len(run_idx) + 1)
        )
        equal_runs = to_lists(
            equal_runs,
            lengths_to_offsets(np.bincount(run_rows, minlength=len(row_idx))),
        )
        span_cols = *spans[:, doc_side, row_idx], *spans[:, 1 - doc_side, row_idx]
        return pa.record_batch(
            [*span_cols, ids[1], scores, equal_runs], schema=PASSAGE_SCHEMA
        )


def _runs(
    windows: np.ndarray, positions: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find exact-match runs from each position, resuming at the nearest shared token.

    The initial runs of all chains come first in the result.
    """
    chain_ids = np.arange(positions.shape[1])
    runs = []
    while len(chain_ids):
        lengths = _common_prefix_lengths(windows, positions, text_ends)
        runs.append((chain_ids, positions, lengths))
        positions = positions + lengths
        resumed = np.zeros(len(chain_ids), bool)
        pending = np.flatnonzero(np.logical_and(*(positions < text_ends)))
        for skips in _SKIPS:
            if not len(pending):
                break
            has_match, nearest_skips = _find_nearest_match(
                windows, positions[:, pending], text_ends[:, pending], skips
            )
            positions[:, pending[has_match]] += nearest_skips
            resumed[pending], pending = has_match, pending[~has_match]
        chain_ids = chain_ids[resumed]
        positions = positions[:, resumed]
        text_ends = text_ends[:, resumed]
    return tuple(map(np.hstack, zip(*runs)))


def _find_nearest_match(
    windows: np.ndarray, positions: np.ndarray, text_ends: np.ndarray, skips: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of positions that reach a shared token via `skips`, and the first such skip."""
    lookahead = skips.max() + 1
    left, right = (
        np.ascontiguousarray(windows[starts, :lookahead].T) for starts in positions
    )
    in_bounds = (
        np.arange(lookahead)[:, None]
        < np.ascontiguousarray(text_ends - positions)[:, None]
    )
    matches = (
        (left[:, None] == right)[*skips]
        & in_bounds[0, skips[0]]
        & in_bounds[1, skips[1]]
    )
    priority = np.arange(len(matches), 0, -1).astype(np.min_scalar_type(len(matches)))
    best = (matches.view(np.uint8) * priority[:, None]).max(axis=0)
    return best > 0, skips[:, len(matches) - best[best > 0]]


def _common_prefix_lengths(
    windows: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    left, right = positions
    lengths = np.minimum(*(ends - positions))
    active = np.arange(len(left))
    offset = 0
    while len(active):
        mismatches = windows[left[active] + offset] != windows[right[active] + offset]
        first_mismatch = mismatches.argmax(axis=1)
        max_lengths = lengths[active]
        max_lengths = np.where(
            (first_mismatch > 0) | mismatches[:, 0],
            np.minimum(max_lengths, offset + first_mismatch),
            max_lengths,
        )
        offset += _TOKENS_PER_STEP
        lengths[active], active = max_lengths, active[max_lengths > offset]
    return lengths


def _in_intervals(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each position lies in one of the sorted half-open intervals."""
    return np.searchsorted(starts, positions, "right") > np.searchsorted(
        ends, positions, "right"
    )


def _argmax_per_range(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the first maximum in each range of `values`."""
    indices = concat_ranges(starts, ends - starts)
    offsets = lengths_to_offsets(ends - starts)[:-1]
    maxima = np.maximum.reduceat(values[indices], offsets).repeat(ends - starts)
    return np.minimum.reduceat(
        np.where(values[indices] == maxima, indices, len(values)), offsets
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    union_size = _count_distinct(np.concatenate([left, right]))
    return (
        _count_distinct(left.copy()) + _count_distinct(right.copy()) - union_size
    ) / union_size


def _count_distinct(values: np.ndarray) -> int:
    """Count the distinct values. Sorts `values` in place and requires it to be non-empty."""
    values.sort()
    return int(np.count_nonzero(values[1:] != values[:-1])) + 1
