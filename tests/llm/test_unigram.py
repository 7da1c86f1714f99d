import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from purser.llm import memo, queries, unigram
from purser.llm.double_array import DoubleArrayTrie
from purser.llm.unigram import UnigramModel
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table, values

PIECES_STRATEGY = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=4), st.floats(-9, -1), max_size=12
)


def make_toy_model(pieces):
    return UnigramModel.from_pieces(dict(enumerate(pieces.items(), 256)), range(256))


def best_score(model, text):
    data = f" {text}".encode() if text else b""
    pieces = list(zip(model.surfaces.to_pylist(), model.scores))
    best = [0.0]
    for end in range(1, len(data) + 1):
        suffix_pieces = [
            (piece, score) for piece, score in pieces if data[:end].endswith(piece)
        ]
        best.append(
            max(best[end - len(piece)] + score for piece, score in suffix_pieces)
        )
    return best[-1]


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=30), st.binary(max_size=5))
@settings(deadline=None)
def test_trie_finds_every_key_at_every_position(keys, separator):
    entries = {key: i for i, key in enumerate(keys)}
    text = separator.join(keys)
    starts = np.arange(len(text))
    limits = np.full(len(text), len(text))
    hits = DoubleArrayTrie.build(entries).prefixes(
        np.frombuffer(text, np.uint8), starts, limits
    )
    actual = {
        (start, value)
        for positions, _, ids in hits
        for start, value in zip(positions, ids)
    }
    assert actual == {
        (i, entries[key]) for key in keys for i in starts if text.startswith(key, i)
    }


@given(
    PIECES_STRATEGY, st.lists(st.text("ab é▁?", max_size=12), min_size=1, max_size=4)
)
@settings(deadline=None)
def test_viterbi_finds_best_score_and_round_trips(pieces, texts):
    model = make_toy_model(pieces)
    encoded = model.encoder()(pa.array(texts))
    assert model.decode(encoded).to_pylist() == texts
    scores = [model.scores[ids].sum() for ids in encoded.to_pylist()]
    assert scores == pytest.approx([best_score(model, text) for text in texts])


def test_encoder_maximizes_score_breaks_ties_by_longest_last_piece_and_falls_back_to_bytes():
    model = make_toy_model(
        {"▁ab": -5.0, "▁a": -1.0, "bc": -1.0, "c": -1.0, "x": -1.0, "xx": -2.0}
    )
    encoded = model.encoder()(pa.array(["abc", "axxx", "aé"]))
    assert encoded.to_pylist() == [[257, 258], [257, 260, 261], [257, 0xC3, 0xA9]]


def test_cached_word_lookup_avoids_full_cache_scan():
    encode = make_toy_model({"▁a": -1.0}).encoder()
    memory_pool = pa.default_memory_pool()
    encode(pa.array([" ".join(map(str, range(100_000)))]))
    encode(pa.array(["a"]))
    bytes_before = memory_pool.total_bytes_allocated()
    assert encode(pa.array(["a a"])).to_pylist() == [[256, 256]]
    assert memory_pool.total_bytes_allocated() - bytes_before < 100_000


def test_cache_slot_collisions_do_not_change_token_ids(monkeypatch):
    model = make_toy_model({"▁a": -1.0})
    texts = pa.array([" ".join(prose(i, 300)) for i in range(3)])
    expected = model.encoder()(texts)
    monkeypatch.setattr(memo, "MEMO_SLOTS", 3)
    encode = model.encoder()
    assert encode(texts) == encode(texts) == expected


def test_edge_case_rows_round_trip_exactly(spark):
    model = queries.load_piece_model()
    texts = [*EDGE_CASE_TEXTS * 2, " ".join(prose(1, 300_000, 10**6))]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *((None, text) for text in texts))
    )
    decoded_df = unigram.decode(
        unigram.encode(docs_df.selectExpr("*", "0 AS token_ids"), model), model
    )
    assert decoded_df.columns == [*docs_df.columns, "token_ids", "decoded"]
    assert values(decoded_df, "decoded") == [text or "" for text in texts]
    assert_rows(unigram.encode(table(spark, DOCS_SCHEMA), model), [])


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    tokens_df = table(
        spark, "token_ids array<int>", *[(ids,) for ids in (None, [1, 2], [3 + 0xFF])]
    )
    tokens_df = tokens_df.union(
        table(spark, "token_ids array<int>", ([264, None, -1, 10**6],))
    )
    decoded_df = unigram.decode(tokens_df, queries.load_piece_model())
    assert values(decoded_df, "decoded") == ["", "", "�", "a" + " ⁇ " * 3]


def test_sentencepiece_decodes_query_output_to_original_texts(spark, data_dir):
    rows = queries.sentence_pieces(spark, data_dir).orderBy("doc_id").collect()
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    texts = read_pandas(data_dir, "documents").sort_values("doc_id").text.tolist()
    assert processor.decode([row.token_ids for row in rows]) == texts
    assert all(row.round_trip for row in rows)
    scores = queries.load_piece_model().scores
    for row, reference_ids in zip(rows, processor.encode(texts)):
        assert scores[row.token_ids].sum() >= scores[reference_ids].sum() - 1e-6
