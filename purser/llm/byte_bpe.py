"""Encode texts to token ids with the `tokenizers` library, caching each distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from purser.llm.arrays import from_binary, lengths_to_offsets, to_lists
from purser.llm.memo import WordCache
from purser.llm.words import SPACE

WORDS_PER_CALL = 512


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A plain byte-level BPE never merges across the boundaries from `_find_word_starts`, so its words
    are encoded through a cache. Other tokenizers, and batches that contain an added token, fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = (
            WordCache(self._encode_words) if _is_plain_byte_level(tokenizer) else None
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = from_binary(texts)
        raw_bytes = data.tobytes()
        if self._memo and not any(token in raw_bytes for token in self._added):
            return self._memo.encode(data, offsets, _find_word_starts(data))
        ids = [self._ids(text.as_py() or "") for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string())
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(strings.slice(i, WORDS_PER_CALL).tolist()) for i in batch_starts]
        )
        _, word_offsets = from_binary(words)
        return to_lists(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for a byte-level BPE that preserves every byte and uses the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word.

    A word starts at an ASCII non-letter that follows an ASCII letter, and at a space that follows
    a visible ASCII character or precedes an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii, is_space = data < 0x7F, data == SPACE
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (
        is_letter[:-1] & (is_ascii & ~is_letter)[1:]
        | (is_ascii & (data > SPACE))[:-1] & is_space[1:]
    )
    is_start[:-1] |= is_space[:-1] & is_letter[1:]
    return is_start
