"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.arrays import from_binary, to_binary, to_lists
from purser.llm.words import WordBatch

MEMO_BYTES = 24 << 20
MEMO_CHUNK_BYTES = 4 << 20
MEMO_SLOTS = 1 << 22


class WordCache:
    """A per-task cache from words to token ids, cleared when it exceeds its size limit.

    The cache is direct-mapped by word hash, so lookup cost is independent of the number of cached
    words. A word evicted by a hash collision is re-encoded the next time it appears.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._slots = np.zeros(MEMO_SLOTS, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for each text in `data`; `is_word_start` marks each word's first byte."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        dict_encoded = to_binary(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        data, offsets = from_binary(words)
        hashes = WordBatch(
            np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets), offsets[:0]
        ).hashes()
        slots = (hashes % np.uint64(MEMO_SLOTS)).view(np.int64)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        if len(misses):
            self._slots[slots[misses]] = cache_indices[misses] = len(
                self._words
            ) + np.arange(len(misses))
            words = words.take(misses)
            self._words = pa.concat_arrays([self._words, words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(words)])
        return cache_indices
