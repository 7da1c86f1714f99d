import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm.arrays import stable_argsort
from purser.llm.words import PUNCTUATION_LOWER_TABLE, WHITESPACE_LOWER_TABLE, WordBatch
from tests.llm.corpora import lower_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAb\x00.é \n ", max_size=40), max_size=6)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (WHITESPACE_LOWER_TABLE, r"[^ \t-\r]+"),
        (PUNCTUATION_LOWER_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["space", "punctuation"],
)
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(rule, pattern, texts):
    batch = WordBatch.of(pa.array(["skipped", *texts], pa.string())[1:], rule)
    expected = [lower_words(text, pattern) for text in texts]
    assert (batch.offsets[1:] - batch.offsets[:-1]).tolist() == list(map(len, expected))
    assert_one_to_one(batch.hashes().tolist(), sum(expected, []))


@given(texts=TEXTS_STRATEGY)
@settings(deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts):
    hashes, _ = WordBatch.of(
        pa.array(texts, pa.string()), WHITESPACE_LOWER_TABLE
    ).shingles(3)
    expected = [
        tuple(words[i : i + 3])
        for words in map(lower_words, texts)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    assert_one_to_one(hashes.tolist(), expected)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
@settings(deadline=None)
def test_stable_argsort_handles_keys_differing_only_in_low_bits(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == expected


def test_long_word_hash_depends_on_chunk_order():
    texts = pa.array(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8])
    assert len(set(WordBatch.of(texts, WHITESPACE_LOWER_TABLE).hashes())) == 2
