"""Search one tile for near-duplicate passages: unresolved documents against earlier sources.

Candidate pairs are generated, filtered and verified locally, so each text is shuffled and hashed
once for all of its pairs in the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from purser.llm.alignment import PASSAGE_SCHEMA, Aligner
from purser.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from purser.llm.exchange import rebatch_records
from purser.llm.frames import iter_chunks
from purser.llm.open_subsequences import UnresolvedSubsequences

if TYPE_CHECKING:
    from purser.llm.passages import PassageRule

TEXT_BYTES_PER_BATCH = 2 << 20
ANCHORS_PER_BATCH = 1 << 16

_ANCHOR_DTYPE = np.dtype([("texts", "<i8", 2), ("places", "<i8", 2)])


def find_maximal_passages(
    docs: pa.Table, sources: pa.Table, slot_range: range, rule: PassageRule
) -> pa.Table:
    """Return the passages of `docs` that match `sources`, excluding those contained in another."""
    passages = PASSAGE_SCHEMA.empty_table()
    docs, sources = (
        list(
            iter_chunks(
                table.combine_chunks().to_batches(), budget=TEXT_BYTES_PER_BATCH
            )
        )
        for table in (docs, sources)
    )
    for source_chunk in sources:
        index = _ShingleIndex(source_chunk, slot_range, rule)
        for doc_chunk in docs:
            for rows in index.passages(doc_chunk):
                passages = _drop_contained_passages(pa.concat_tables([passages, rows]))
    return passages


def hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each document id.

    The hash modulo a shingle's count is the document's slot among those containing that shingle.
    """
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    hashes = [
        xxhash.xxh64_intdigest(raw, 42)
        for raw in unique_ids.astype("<i8").view("V8").tolist()
    ]
    return np.array(hashes, np.uint64).view(np.int64)[inverse]


class _ShingleIndex:
    """An index of source documents' shingles, sorted by key and then by the preceding key."""

    def __init__(
        self, sources: pa.RecordBatch, slot_range: range, rule: PassageRule
    ) -> None:
        self._ids = sources["doc_id"].to_numpy()
        self._lots = hash_doc_ids(self._ids)
        self._turns = slot_range
        self._rule = rule
        self._tokens, self._offsets = rule.shingles(sources["text"])
        self._keys, codes = np.unique(self._tokens.view(np.int64), return_inverse=True)
        source_idx = offsets_to_row_indices(self._offsets)
        positions = concat_ranges(0, np.diff(self._offsets))
        contexts = codes << 32 | np.where(positions > 0, np.roll(codes, 1) + 1, 0)
        order = np.argsort(contexts)
        self._contexts = contexts[order]
        self._hub = source_idx[order]
        self._places = positions[order]
        self._bits = np.zeros((len(self._keys) + 1, len(sources) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (codes, source_idx >> 3),
            (128 >> (source_idx & 7)).astype(np.uint8),
        )

    def passages(self, docs: pa.RecordBatch) -> Iterator[pa.Table]:
        """Align each document with the sources that share enough of an unresolved subsequence."""
        if not len(self._keys):
            return
        tokens, offsets = self._rule.shingles(docs["text"])
        aligner = Aligner(
            np.append(self._ids, docs["doc_id"].to_numpy()),
            np.append(self._tokens, tokens),
            np.append(self._offsets, offsets[1:] + len(self._tokens)),
            self._rule,
        )
        for anchors in rebatch_records(
            self._sifted(docs), ANCHORS_PER_BATCH * _ANCHOR_DTYPE.itemsize
        ):
            text_pairs = anchors["texts"].T
            positions = anchors["places"].T
            pair_offsets = run_offsets(*text_pairs)
            batches = aligner.passages(
                text_pairs[:, pair_offsets[:-1]],
                offsets_to_row_indices(pair_offsets),
                positions,
            )
            yield pa.Table.from_batches(batches, PASSAGE_SCHEMA)

    def _sifted(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield `_ANCHOR_DTYPE` records for the candidate pairs, sorted within each pair."""
        rows = zip(
            docs["doc_id"].to_pylist(), docs["probes"], docs["shingles"], docs["spans"]
        )
        for text_idx, (doc_id, probes, shingles, spans) in enumerate(
            rows, len(self._ids)
        ):
            source_idx, doc_pos, source_pos = self._anchors(doc_id, probes.values)
            if not len(source_idx):
                continue
            is_candidate = np.bincount(source_idx, minlength=len(self._ids)) > 0
            candidates = np.flatnonzero(is_candidate)
            unresolved = UnresolvedSubsequences(
                shingles.values.to_numpy(), spans.as_py(), self._rule
            )
            is_candidate[candidates] = unresolved.may_come_from(candidates, self._hold)
            selected = np.flatnonzero(is_candidate[source_idx])
            selected = selected[
                np.lexsort(
                    [
                        doc_pos[selected] << 32 | source_pos[selected],
                        source_idx[selected],
                    ]
                )
            ]
            anchors = np.empty(len(selected), _ANCHOR_DTYPE)
            anchors["texts"][:, 0], anchors["texts"][:, 1] = (
                text_idx,
                source_idx[selected],
            )
            anchors["places"][:, 0], anchors["places"][:, 1] = (
                doc_pos[selected],
                source_pos[selected],
            )
            yield anchors

    def _anchors(self, doc_id: int, probes: pa.StructArray) -> tuple[np.ndarray, ...]:
        """Return the source index, document position and source position of each probe match.

        Only earlier sources whose slot is in the slot range can match. Consecutive probes that
        extend the same exact match produce a single anchor.
        """
        probes = np.stack([field.to_numpy() for field in probes.flatten()])
        positions, keys, counts = probes[:, probes[2] > self._turns.start]
        order = np.argsort(positions)
        positions = positions[order]
        codes = self._codes(keys[order])
        counts = counts[order]
        is_consecutive = np.diff(positions, prepend=-2) == 1
        contexts = (
            codes << 32
            | np.where(is_consecutive, np.roll(codes, 1), len(self._keys)) + 1
        )
        bounds = [codes << 32, contexts + 1], [contexts, codes + 1 << 32]
        lows, highs = np.searchsorted(self._contexts, bounds).reshape(2, -1)
        matches = concat_ranges(lows, highs - lows)
        source_idx = self._hub[matches]
        probe_idx = np.tile(np.arange(len(positions)), 2).repeat(highs - lows)
        slots = self._lots[source_idx] % counts[probe_idx]
        is_eligible = (
            (self._turns.start <= slots)
            & (slots < self._turns.stop)
            & (self._ids[source_idx] < doc_id)
        )
        return (
            source_idx[is_eligible],
            positions[probe_idx[is_eligible]],
            self._places[matches[is_eligible]],
        )

    def _hold(self, source_idx: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each given source contains each key."""
        return (
            np.unpackbits(self._bits[self._codes(keys)], axis=1)
            .view(bool)
            .T[source_idx]
        )

    def _codes(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank among the indexed keys, or `len(self._keys)` if it is missing."""
        codes = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys.take(codes, mode="clip") == keys, codes, len(self._keys)
        )


def _drop_contained_passages(passages: pa.Table) -> pa.Table:
    sort_cols = "doc_id", "start", "end", "source_doc_id", "source_start", "source_end"
    order = [
        (name, "descending" if name == "end" else "ascending") for name in sort_cols
    ]
    order = pc.sort_indices(passages, order).to_numpy()
    doc_ids, ends = (passages[name].to_numpy()[order] for name in ("doc_id", "end"))
    running_max_end = np.maximum.accumulate(
        offsets_to_row_indices(run_offsets(doc_ids)) << 32 | ends
    )
    return passages.take(order[run_offsets(running_max_end)[:-1]])
