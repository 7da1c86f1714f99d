"""Compare corpus queries with their reference SQL on sample tables and synthetic edge cases."""

import pandas as pd
import pytest

from purser.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, prose
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    item = prose(1, 25)
    doc = prose(2, 200)
    texts = [
        doc,
        replace_random_words(doc, 1, 2),
        item[:9],
        item[3:13] + doc[:5] + item,
        item[:12] * 2,
    ]
    texts = [
        *map(" ".join, texts),
        ", ".join(item).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    items = {
        10: " ".join(item),
        9: " ".join(item[5:8]),
        2: "ha ha",
        3: "",
        4: None,
        5: "ÜNÏ",
    }
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": list(items), "text": list(items.values())},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["benchmark overlap", "near-duplicate classes"],
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    corpus_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, sql)
