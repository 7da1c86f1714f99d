"""Split batches of texts into words and compute 64-bit hashes of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.arrays import (
    from_binary,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

# Bytes of text to hash at a time, small enough that intermediate arrays fit in the CPU cache.
HASHED_BYTES = 1 << 17

SPACE = 0x20
_ALL_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables for word splitting. Each maps every separator to a space.
WHITESPACE_CASED_TABLE = b"".join(
    b" " if byte.isspace() else byte for byte in _ALL_BYTES
)
WHITESPACE_LOWER_TABLE = WHITESPACE_CASED_TABLE.lower()
PUNCTUATION_LOWER_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower()
    for byte in _ALL_BYTES
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts. Text `i` spans words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split texts into words using one of the tables above. A null text has no words."""
        texts = texts.cast(pa.string()).fill_null("")
        raw, text_offsets = from_binary(pc.binary_join_element_wise("", texts, " "))
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `max_bytes` bytes, in 8-byte blocks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_tail_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_tail_blocks)
            byte_offsets = concat_ranges(1, n_tail_blocks) * 8
            tail_hashes = self._block_hashes(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
            )
        return hashes

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in text order, and each text's offsets.

        A text with at least one but fewer than `width` words yields one shingle of all its words.
        """
        hashes = self.hashes()
        word_counts = np.diff(self.offsets)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        sums = np.zeros(len(hashes), np.uint64)
        for position, multiplier in enumerate(generate_odd_multipliers(width, seed=1)):
            terms = padded[position : position + len(hashes)] * multiplier
            terms[self.offsets[:-1][(word_counts > 0) & (word_counts <= position)]] = 0
            sums += terms
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return mix64(
            sums[concat_ranges(self.offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)
