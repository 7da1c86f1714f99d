import re

import numpy as np
import pytest

from purser.llm import queries
from purser.llm.kmeans_tree import KMeansTree
from purser.llm.neighbours import NeighbourIndex, select_valid_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.plan_checks import record_plans
from tests.support import INF, NAN, assert_rows, read_pandas, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return 4 * rng.normal(size=(30, 8))[rng.integers(30, size=count)] + rng.normal(
        size=(count, 8)
    )


def brute_force_knn(matrix, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def recall(result, expected):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        true_pairs & {(row.query_id, row.vec_id) for row in result.collect()}
    ) / len(true_pairs)


def build_index(spark, matrix, **index_options):
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    )
    return NeighbourIndex.build(select_valid_vectors(vectors), **index_options)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    matrix = make_clustered_vectors(600)
    tree = KMeansTree.fit(matrix, branching=4, leaf_rows=10)
    for vector, leaf in zip(matrix[:20], tree.assign(matrix[:20])):
        visit_order = list(tree.best_bins(vector))
        assert (
            visit_order[0] == leaf
            and len(visit_order) == len(set(visit_order)) == tree.n_leaves
        )


def test_calibrated_search_achieves_high_recall_with_few_leaf_visits(spark):
    matrix = make_clustered_vectors(4_000)
    index = build_index(spark, matrix, sample_rows=1_000, leaf_rows=32)
    visits = index.calibrate(recall=0.95)
    result = index.search(index.rows.where("vec_id % 20 = 0"), visits)
    assert index.rows.count() == 4_000 and visits < index.tree.n_leaves / 5
    assert recall(result, brute_force_knn(matrix, range(0, 4_000, 20))) >= 0.92


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    matrix = make_clustered_vectors(300) + 1e7
    matrix[::3] = matrix[0]
    index = build_index(spark, matrix, leaf_rows=16)
    result = index.search(
        index.rows.where("vec_id < 60"), index.tree.n_leaves, pack_rows=25
    )
    assert_rows(result, brute_force_knn(matrix, range(60)))


@pytest.mark.parametrize(("count", "expected"), [(300, 10), (10, 9)])
def test_returns_full_neighbour_count_with_small_leaves(spark, count, expected):
    index = build_index(spark, make_clustered_vectors(count), leaf_rows=8)
    neighbour_counts = index.search(index.rows, visits=1).groupBy("query_id").count()
    assert index.tree.n_leaves > 1
    assert_rows(neighbour_counts, [(query_id, expected) for query_id in range(count)])


@pytest.mark.parametrize("pack_rows", [7, None])
def test_searches_only_visited_leaves_regardless_of_pack_size(spark, pack_rows):
    matrix = np.random.default_rng(0).normal(size=(400, 8))
    index = build_index(spark, matrix, leaf_rows=30)
    assigned_leaves = index.tree.assign(matrix)
    expected = []
    for query_id in range(100):
        candidate_ids = np.flatnonzero(
            np.isin(assigned_leaves, list(index.tree.best_bins(matrix[query_id]))[:3])
        )
        neighbours = brute_force_knn(
            matrix[candidate_ids], [np.searchsorted(candidate_ids, query_id)], k=5
        )
        expected += [
            (query_id, rank, candidate_ids[i], distance)
            for _, rank, i, distance in neighbours
        ]
    assert_rows(
        index.search(index.rows.where("vec_id < 100"), 3, 5, pack_rows), expected
    )


def test_duplicate_vectors_are_pruned_before_shuffle(spark, monkeypatch):
    matrix = make_clustered_vectors(3_300)
    matrix[::3] = matrix[0]
    index = build_index(spark, matrix)
    plans = record_plans(monkeypatch)
    result = index.search(index.rows.where("vec_id IN (0, 30, 3000)"), visits=1)
    assert_rows(result, brute_force_knn(matrix, [0, 30, 3_000]))
    assert re.search(r"WindowGroupLimit .*vector#.*Partial", "\n".join(plans))


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 2.0, 3.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (1, [4.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors = select_valid_vectors(table(spark, VECTORS_SCHEMA, *rows))
    index = NeighbourIndex.build(vectors)
    assert_rows(
        index.search(vectors, index.calibrate()), [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    )


@pytest.mark.parametrize("count", [0, 1])
def test_empty_and_single_row_tables_return_no_neighbours(spark, count):
    index = build_index(spark, make_clustered_vectors(count))
    assert_rows(index.search(index.rows, index.calibrate()), [])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_query_achieves_90_percent_recall(spark, data_root, scale):
    embeddings = read_pandas(data_root / scale, "embeddings").sort_values("vec_id")
    matrix = np.stack(embeddings.embedding).astype(float)
    result = queries.nearest_embeddings(spark, str(data_root / scale))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result, brute_force_knn(matrix, range(0, len(matrix), 100))) >= 0.9
