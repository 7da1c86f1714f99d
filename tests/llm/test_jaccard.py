import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import queries
from purser.llm.arrays import mix64
from purser.llm.combination_prefix import signatures
from purser.llm.components import connected_components
from purser.llm.exchange import Exchange
from purser.llm.frames import Workspace, salted_join
from purser.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from purser.llm.sieve import KeyFrequencyFilter
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_jaccard_components,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table


@given(
    seed=st.integers(0, 10**6),
    common=st.integers(1, 150),
    percent=st.sampled_from([30, 50, 80, 95, 100]),
    frequencies=st.lists(st.sampled_from([2, 7, 8, 30, 64]), min_size=1, max_size=3),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_similarity_threshold_share_a_signature(
    seed, common, percent, frequencies
):
    rng = np.random.default_rng(seed)
    union_size = common * 100 // percent
    tokens = rng.integers(0, 2**64, union_size, np.uint64)
    # The tokens that the sets do not share are the rarest, so they fill the prefixes first.
    counts = np.sort(rng.choice(frequencies, union_size))[::-1]
    membership = np.append(
        np.zeros(common), rng.choice([1, 2, 2 - seed % 2], union_size - common)
    )
    left_signatures, right_signatures = (
        signatures(tokens[mask], counts[mask], int(mask.sum()), percent)
        for mask in (membership != 1, membership != 2)
    )
    assert np.intersect1d(left_signatures, right_signatures).size


def test_sets_with_one_frequent_token_in_common_share_no_signature():
    tokens = mix64(np.arange(1, 200, dtype=np.uint64))
    counts = np.full(100, 64)
    tokens[99] = 0
    signature_sets = (
        signatures(subset, counts, 100, 80) for subset in (tokens[:100], tokens[99:])
    )
    assert not np.intersect1d(*signature_sets).size


@pytest.mark.parametrize("fan_out", [7, 2], ids=["direct", "relayed"])
def test_frequency_filter_counts_exactly_up_to_cap_and_distributes_hot_key(
    spark, fan_out
):
    record_dtype = np.dtype([("key", "<u8"), ("value", "<i8")])
    rng = random.Random(1)
    rows = [
        [rng.choice([1, rng.randrange(3000)]) for _ in range(50)] for _ in range(120)
    ]

    def extract_records(batch):
        values = np.array(" ".join(batch["text"].to_pylist()).split(), np.int64)
        return np.array(list(zip(mix64(values.view(np.uint64)), values)), record_dtype)

    def build_output_batch(records, counts):
        return pa.record_batch({"value": records["value"].copy(), "n": counts})

    docs = documents(spark, [list(map(str, row)) for row in rows]).repartition(6)
    key_filter = KeyFrequencyFilter(
        Exchange(record_dtype, itemgetter("key"), 7, fan_out),
        ceiling=3,
        batch_bytes=1_000,
    )
    result = key_filter.repeated(
        docs, extract_records, build_output_batch, "value long, n long"
    )
    result = result.selectExpr("*", "spark_partition_id() AS task").collect()
    counts = Counter(sum(rows, []))
    expected = {(value, min(n, 3)): n for value, n in counts.items() if n > 1}
    assert Counter(row[:2] for row in result) == expected
    assert len({row.task for row in result if row.value == 1}) > 1


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(100).selectExpr("id", "least(id, 2) AS k")
    lookup_df = (
        skewed_df.groupBy("k").count().selectExpr("k", "count AS uses", "-k AS label")
    )
    joined_df = salted_join(skewed_df, lookup_df, "k", "id", per_task=7).select(
        "id", "label"
    )
    assert_rows(joined_df, [(i, -min(i, 2)) for i in range(100)])


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(100, 130)),
        (50, 50),
    ]
    expected = [(i, -20) for i in range(-19, 20)] + [
        (i, 100) for i in [*range(101, 130), 900]
    ]
    with Workspace(spark, "test") as workspace:
        assert_rows(
            connected_components(table(spark, "a long, b long", *edges), workspace),
            expected,
        )


def test_high_degree_nodes_are_split_without_losing_edges(spark):
    edges = [(900, leaf) for leaf in range(60)] + [
        (100, leaf) for leaf in range(101, 160)
    ]
    expected = [(i, 0) for i in [*range(1, 60), 900]] + [
        (i, 100) for i in range(101, 160)
    ]
    with Workspace(spark, "test") as workspace:
        result = connected_components(
            table(spark, "a long, b long", *edges), workspace, per_task=8
        )
        assert_rows(result, expected)


def test_similarity_classes_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    cluster_words = prose(1, 70)
    chain_words = prose(2, 400)
    threshold_words = prose(3, 14)
    texts = [
        replace_random_words(cluster_words, seed, seed % 4) for seed in range(1, 150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        threshold_words,
        threshold_words[:12],
        prose(4, 14),
        prose(4, 11),
        prose(5, 30_000),
    ]
    texts += [
        replace_random_words(prose(5, 30_000), 0, 200),
        *(prose(seed, 40) for seed in range(10, 20)),
    ]
    texts = [
        *map(" ".join, texts),
        "ONE",
        "a b",
        "A\tb",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    result = similarity_classes(
        with_conflicting_columns(documents(spark, texts)), block_tokens=1_500
    )
    assert_rows(result, brute_force_jaccard_components(dict(enumerate(texts))))


def test_tiled_comparison_finds_pairs_missed_by_leader_comparison(spark):
    texts = [" ".join(prose(seed, 4 + seed % 9, 24)) for seed in range(250)]
    result = similarity_classes(
        documents(spark, texts), width=1, percent=60, block_tokens=200
    )
    assert_rows(
        result,
        brute_force_jaccard_components(dict(enumerate(texts)), width=1, percent=60),
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [prose(seed, seed % 9, 12) for seed in range(200)]
    token_sets, expected = list(map(set, texts)), []
    for doc_id, tokens in filter(itemgetter(1), enumerate(token_sets)):
        earlier_ids = {
            token_sets.index(other)
            for other in (
                [tokens] if tokens in token_sets[:doc_id] else token_sets[:doc_id]
            )
        }
        scores = {
            other_id: len(tokens & token_sets[other_id])
            / len(tokens | token_sets[other_id])
            for other_id in earlier_ids
        }
        expected += [
            (doc_id, other_id, score)
            for other_id, score in scores.items()
            if score >= 0.5
        ]
    result = find_similar_pairs(
        documents(spark, texts), width=1, percent=50, block_tokens=150
    )
    assert_rows(result, expected)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, None),
        (4, None),
        (5, "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows))
    )
    expected = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, (1, "a"), (3, None), (4, None), (5, "b"))
    )
    assert deduplicated_df.columns == expected.columns
    assert_rows(deduplicated_df, expected.collect())


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert_rows(similarity_classes(table(spark, DOCS_SCHEMA)), [])
    with pytest.raises(ValueError, match="percent"):
        similarity_classes(table(spark, DOCS_SCHEMA), percent=0)


def test_near_duplicate_classes_query_matches_brute_force(spark, data_dir):
    docs = read_pandas(data_dir, "documents")
    expected = brute_force_jaccard_components(dict(zip(docs.doc_id, docs.text)))
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)
