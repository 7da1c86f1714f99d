"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie (Kudo 2018)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from purser.functions.columns import column
from purser.llm.arrays import (
    from_binary,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    to_binary,
    to_lists,
)
from purser.llm.double_array import DoubleArrayTrie
from purser.llm.frames import sanitize_utf8, with_computed_columns
from purser.llm.memo import MEMO_CHUNK_BYTES, WordCache
from purser.llm.words import SPACE

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
FALLBACK_PENALTY = 10.0
LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces with log scores, plus 256 byte-fallback pieces for other characters.

    Text is not normalised. A space is prepended and spaces represent the marker, so a literal
    U+2581 uses the byte fallback and every text round-trips exactly.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    spans_words: bool

    @classmethod
    def from_pieces(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> UnigramModel:
        """Build a model from each id's piece and log score, and the ids of bytes 0 to 255."""
        vocab_size = max([*pieces, *byte_ids, *control_ids]) + 1
        piece_bytes = {
            id_: piece.replace(SPACE_MARKER, " ").encode()
            for id_, (piece, _) in pieces.items()
        }
        piece_scores = [score for _, score in pieces.values()]
        scores = np.full(vocab_size, min(piece_scores, default=0.0) - FALLBACK_PENALTY)
        scores[list(pieces)] = piece_scores
        surfaces = piece_bytes | dict.fromkeys(control_ids, b"")
        surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        return cls(
            DoubleArrayTrie.build({text: id_ for id_, text in piece_bytes.items()}),
            scores,
            np.array(byte_ids, np.int32),
            pa.array(
                [surfaces.get(id_, UNKNOWN_SURFACE) for id_ in range(vocab_size + 1)],
                pa.binary(),
            ),
            any(b" " in text.lstrip(b" ") for text in piece_bytes.values()),
        )

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model file that has byte fallback.

        Unigram scores are used unchanged. A BPE model stores integer merge ranks instead, which
        are replaced with Zipf-distributed log probabilities in id order.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback pieces")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array([processor.get_score(id_) for id_ in ids])
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        pieces = dict(zip(ids, zip(map(processor.id_to_piece, ids), scores)))
        return cls.from_pieces(
            pieces, byte_ids, [*filter(processor.is_control, range(len(processor)))]
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids and caches word segmentations."""
        cache = WordCache(self._segment)

        def encode(texts: pa.Array) -> pa.ListArray:
            texts = texts.cast(pa.string()).fill_null("")
            prefixed = pc.binary_join_element_wise("", texts, " ")
            data, offsets = from_binary(pc.if_else(pc.equal(texts, ""), "", prefixed))
            is_word_start = np.zeros(len(data), bool)
            if not self.spans_words:
                is_word_start[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
            return cache.encode(data, offsets, is_word_start)

        return encode

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self.surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = from_binary(self.surfaces.take(ids))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = to_binary(data, offsets[np.append(0, ends)]).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
        return pa.array(texts, pa.string())

    def _segment(self, words: pa.Array) -> pa.ListArray:
        slices = slice_by_weight(pc.binary_length(words).to_numpy(), LATTICE_BYTES)
        return pa.concat_arrays(
            [self._viterbi(*from_binary(words[batch_slice])) for batch_slice in slices]
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Find the best path through each word's lattice, advancing all words a byte at a time."""
        word_lengths = np.diff(offsets)
        positions = np.arange(len(data))
        depth = concat_ranges(0, word_lengths).astype(
            np.min_scalar_type(word_lengths.max())
        )
        single_byte_ids, edges = self.byte_ids[data], []
        for starts, length, ids in self.trie.prefixes(
            data, positions, offsets[1:].repeat(word_lengths)
        ):
            if length == 1:
                single_byte_ids[starts] = ids
            else:
                edges.append((starts, starts + length, ids))
        start, end, piece = map(
            np.concatenate, zip(*edges, (positions, positions + 1, single_byte_ids))
        )
        order = np.argsort(depth[start], kind="stable")
        start = start[order]
        end = end[order]
        piece = piece[order]
        edge_scores = self.scores[piece]

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for low, high in pairwise(run_offsets(depth[start]).tolist()):
            path_scores = edge_scores[low:high] + (
                best_scores[start[low:high]] if low else 0.0
            )
            improved = np.flatnonzero(path_scores > best_scores[end[low:high]])
            improved_ends = end[low:high][improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                improved + low,
            )

        path_ids = np.full(len(data), -1, np.int32)
        cursor = offsets[1:]
        while len(cursor):
            edge = backpointers[cursor]
            cursor = start[edge]
            path_ids[cursor] = piece[edge]
            cursor = cursor[depth[cursor] > 0]
        token_starts = np.flatnonzero(path_ids >= 0)
        return to_lists(path_ids[token_starts], np.searchsorted(token_starts, offsets))


def encode(
    docs: DataFrame, model: UnigramModel, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add `token_ids`, the highest-scoring segmentation of each full text, without a shuffle.

    With `verify`, also add `round_trip`: whether the ids decode back to the text. Ties go to the
    path with the longest last piece. A null or empty text produces no ids. All rows are preserved,
    including duplicates, as are all columns except those replaced by the new ones.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def init_task() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = broadcast_model.value.encoder()

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder(texts)
            if not verify:
                return [ids]
            return [
                ids,
                pc.equal(broadcast_model.value.decode(ids), texts.fill_null("")),
            ]

        return encode_batch

    schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_computed_columns(
        docs, sanitize_utf8(text_col), init_task, schema, MEMO_CHUNK_BYTES
    )


def decode(df: DataFrame, model: UnigramModel, ids_col: str = "token_ids") -> DataFrame:
    """Add or replace `decoded`, the text decoded from each list of token ids.

    A null or empty list decodes to an empty string and control ids are skipped. Null and unknown
    ids decode to U+2047 surrounded by spaces, and byte pieces that are invalid UTF-8 to U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [broadcast_model.value.decode(ids)]

    return with_computed_columns(
        df, column(ids_col), lambda: decode_batch, "decoded string"
    )
