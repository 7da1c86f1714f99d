import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from purser.llm import queries
from purser.llm.byte_bpe import TextEncoder
from purser.llm.seekable import FrameReader, FrameWriter
from purser.llm.token_shards import TokenStore
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table, values

FRAGMENTS = [*"aZé1 .'\n\t\x1c\x7f  中🙂", "  ", "'s", "'ll", "\n\n", "the"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(library):
    return TextEncoder(library.to_str())


def expected_rows(library, rows):
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            np.array(token_ids, "<u4")
        ), token_ids
        offset += len(token_ids)


def small_file():
    writer = FrameWriter(stream := io.BytesIO(), width=4)
    writer.add(-3, np.array([70_000, 1]))
    writer.add(8, np.arange(50))
    writer.finish()
    return stream.getvalue()


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))
    text = "It's A  test."
    encoded = TextEncoder(tokenizer.to_str())(pa.array([text, None])).to_pylist()
    assert encoded == [tokenizer.encode(text, add_special_tokens=False).ids, []]


def test_standard_zstd_reader_returns_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        small_file(), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == [70_000, 1, *range(50)]


@pytest.mark.parametrize("place", [0, 10, -1, -9, -45, -37, -60])
def test_detects_corruption(place):
    # Deliberately flip one bit in a frame, the footer, the seek table or the directory.
    corrupted = bytearray(small_file())
    corrupted[place] ^= 1
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(corrupted)).ids(0)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, vocabulary, library, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(prose(0, 50_000)),
        *(" ".join(prose(i, 99)) for i in range(30)),
    ]
    rows = [*zip(range(20, -99, -3), texts), (17, ""), (17, "twin"), (None, "no id")]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows))
    store_dir = str(tmp_path / "a störe")
    store = TokenStore.write(docs_df, store_dir, vocabulary, shard_bytes=80_000)
    assert store.manifest().count() > 2
    assert_rows(store.read(), expected_rows(library, rows))
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs_df, store_dir, vocabulary)


def test_only_requested_frames_are_decompressed(spark, vocabulary, folder):
    store = TokenStore.write(
        documents(spark, ["first", "second", "third"]), folder, vocabulary
    )
    (shard,) = Path(folder).glob("shards/*")
    # Deliberately corrupt the first frame and simulate an orphan file from a failed task attempt.
    shard.write_bytes(b"XXXX" + shard.read_bytes()[4:])
    shard.with_name("abandoned.zst").write_bytes(b"half")
    assert values(store.read([2, 77]), "doc_id") == [2]
    with pytest.raises(Exception, match="document 0 cannot be decompressed"):
        store.read().collect()


def test_empty_input_writes_empty_store(spark, vocabulary, folder):
    assert_rows(
        TokenStore.write(table(spark, DOCS_SCHEMA), folder, vocabulary).read(), []
    )


def test_token_files_query_matches_reference_tokenizer(spark, data_dir, library):
    docs_pdf = read_pandas(data_dir, "documents")
    expected = (
        row[:4] for row in expected_rows(library, zip(docs_pdf.doc_id, docs_pdf.text))
    )
    assert_rows(queries.token_files(spark, data_dir), expected)
