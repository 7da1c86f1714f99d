import hashlib
from collections import defaultdict

import pytest

from purser.llm import queries
from purser.llm.decontamination import compute_contamination, drop_contaminated
from purser.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_overlaps(texts, items, window=10):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = lower_words(text, WORD_PATTERN)
        for i in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[i : i + window])].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in texts:
        words = lower_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_items = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in items_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_items |= items_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_items)


def test_matches_brute_force_on_small_vocabulary_and_edge_cases(spark):
    texts = [" ".join(prose(seed, 60, 3)) for seed in range(30)] + EDGE_CASE_TEXTS
    items = [
        (seed, ", ".join(prose(seed, seed % 9, 3)).upper()) for seed in range(95, 115)
    ]
    items += [(7, "ha " * 30), (8, "çödé 中文"), (8, "one"), (9, None), (10, "ünï")]
    docs = with_conflicting_columns(documents(spark, texts)).repartition(3)
    result = compute_contamination(
        docs, with_conflicting_columns(table(spark, ITEMS_SCHEMA, *items)), window=6
    )
    assert_rows(result, brute_force_overlaps(enumerate(texts), items, window=6))


def test_phrase_does_not_match_across_document_boundaries(spark):
    docs = documents(spark, ["a b", None, "c d"]).coalesce(1)
    assert_rows(
        compute_contamination(docs, table(spark, ITEMS_SCHEMA, (1, "b c"))).where(
            "n_hit > 0"
        ),
        [],
    )


@pytest.mark.parametrize(
    ("slop", "expected"),
    [
        (0, [(0, 1, 4, True)]),
        (1, [(0, 1, 4, True), (1, 0, 4, False)]),
        (3, [(0, 1, 4, True), (1, 0, 4, False), (2, 1, 7, False)]),
    ],
)
def test_proximity_matches_are_ordered_and_minimal(spark, tmp_path, slop, expected):
    docs = documents(
        spark, ["a a b c c", "a x b c", "b a x x b x c", "c b a", "a b"]
    ).coalesce(1)
    PhraseIndex.build(docs, str(tmp_path / "index"))
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    result = index.search(table(spark, ITEMS_SCHEMA, (5, "a b c")), slop=slop)
    assert_rows(result.drop("item_id"), expected)


def test_large_benchmark_is_searched_in_blocks(spark, tmp_path):
    texts = [" ".join(prose(seed, 12)) for seed in range(9)]
    index = PhraseIndex.build(documents(spark, texts), str(tmp_path / "index"))
    result = index.search(
        table(spark, ITEMS_SCHEMA, *enumerate(texts)), block_bytes=300
    )
    assert_rows(result, [(i, str(i), 0, 12, True) for i in range(9)])


def test_handles_null_and_duplicate_ids(spark):
    docs = table(
        spark,
        DOCS_SCHEMA,
        (None, "a b"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "c"),
        (3, None),
    )
    items = table(spark, ITEMS_SCHEMA, (None, "a"), (4, "b"), (4, "b"))
    assert_rows(
        compute_contamination(docs, items),
        [(1, 3, 2, ["4"]), (2, 1, 0, []), (3, 0, 0, [])],
    )
    clean_df = drop_contaminated(with_conflicting_columns(docs), items)
    assert_rows(clean_df, with_conflicting_columns(docs).where("doc_id > 1").collect())


def test_handles_empty_tables(spark):
    assert_rows(
        compute_contamination(
            table(spark, DOCS_SCHEMA), table(spark, ITEMS_SCHEMA, (1, "a"))
        ),
        [],
    )
    assert_rows(
        compute_contamination(documents(spark, ["a"]), table(spark, ITEMS_SCHEMA)),
        [(0, 1, 0, [])],
    )


def test_benchmark_overlap_query_matches_brute_force(spark, data_dir):
    docs, items = (read_pandas(data_dir, name) for name in ("documents", "benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_overlaps(
            zip(docs.doc_id, docs.text), items.values
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)
