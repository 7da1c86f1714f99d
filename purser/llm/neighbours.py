"""Approximate Euclidean nearest-neighbour search over the leaves of a k-means tree.

The tree is fitted on a bounded sample and broadcast. Adjacent leaves are grouped into shards, and
each query is routed once to every shard containing a leaf it probes. A shard's rows and queries are
split into bounded-size blocks ("packs") so that a skewed leaf is spread across many tasks, and each
pair of packs is compared exactly, leaf by leaf. Heavily duplicated vectors are limited to the
copies that can win a tie-break, which avoids quadratic work.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.llm.arrays import from_lists, offsets_to_row_indices, rank_in_run
from purser.llm.frames import iter_chunks, with_computed_columns
from purser.llm.kmeans_tree import KMeansTree
from purser.runtime import repartition_across_cores, create_small_df, staged

log = logging.getLogger(__name__)

ELEMENTS_PER_PACK = 1 << 19
LARGE_LEAF_ROWS = 1024
PROBED_ROWS = 1024
MIN_SAMPLE_PER_LEAF = 8
MAX_BUFFERED_CANDIDATES = 1 << 18
ELEMENTS_PER_BATCH = 1 << 20

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Select `vec_id` and `vector` from the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Other columns
    are ignored.
    """
    vector = column(vector_col).cast("array<double>").alias("vector")
    vectors = df.select(column(id_col).cast("long").alias("vec_id"), vector)
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree, its indexed rows (`vec_id`, `vector`, `leaf`) and the row count per leaf."""

    tree: KMeansTree
    rows: DataFrame
    sizes: dict[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 50_000,
        branching: int = 16,
        leaf_rows: int = 128,
    ) -> NeighbourIndex:
        """Build an index from the output of `select_valid_vectors`.

        Only vectors of the most common dimension are indexed, since others are not comparable.
        The tree is fitted on a hash-based sample of at most `sample_rows` vectors and targets
        `leaf_rows` rows per leaf, as far as the sample size allows. Empty input produces an index
        that returns no results.
        """
        vectors = staged(vectors)
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, total_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        vectors = vectors.filter(F.size("vector") == dim)
        sampled = (
            _sample_by_hash(vectors, sample_rows, total_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample = _to_matrix(sampled) if total_rows else np.zeros((1, dim))
        samples_per_leaf = max(
            MIN_SAMPLE_PER_LEAF, leaf_rows * len(sample) // max(total_rows, 1)
        )
        tree = KMeansTree.fit(sample, branching, samples_per_leaf)
        broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)

        def assign_leaves(chunk: pa.Array) -> list[pa.Array]:
            return [pa.array(broadcast_tree.value.assign(_to_matrix(chunk)))]

        indexed = staged(
            with_computed_columns(
                vectors, F.col("vector"), lambda: assign_leaves, "leaf int"
            )
        )
        return cls(tree, indexed, _count_rows_per_leaf(indexed))

    def calibrate(
        self, k: int = 10, recall: float = 0.97, probe_rows: int = 256
    ) -> int:
        """Return the number of leaf visits needed to reach the target `recall` at `k`.

        The number is increased in 10% steps. Recall is measured on `probe_rows` indexed rows
        against a brute-force search over all rows.
        """
        probes = _sample_by_hash(
            self.rows, probe_rows, sum(self.sizes.values())
        ).toArrow()
        if len(probes) < 2:
            return self.tree.n_leaves
        ids = probes["vec_id"].to_numpy()
        matrix = _to_matrix(probes["vector"].combine_chunks())

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packs = iter_chunks(batches, "vector", PROBED_ROWS * matrix.shape[1])
            pairs = (
                (ids, matrix, p["vec_id"].to_numpy(), _to_matrix(p["vector"]))
                for p in packs
            )
            return _search_pack_pairs(pairs, k)

        ground_truth = F.broadcast(
            _rank_top_k(self.rows.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k)
        )
        neighbour_leaves = (
            self.rows.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        neighbour_leaves, required_visits = dict(neighbour_leaves.collect()), []
        for probe_id, vector in zip(ids.tolist(), matrix):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(vector), 1)
            }
            required_visits += [leaf_ranks[leaf] for leaf in neighbour_leaves[probe_id]]
        visits = 1
        while (measured_recall := np.mean(np.array(required_visits) <= visits)) < min(
            recall, 1
        ):
            visits = min(math.ceil(1.1 * visits), self.tree.n_leaves)
        log.info(
            "recall is %.3f in %d of %d leaves",
            measured_recall,
            visits,
            self.tree.n_leaves,
        )
        return visits

    def search(
        self, queries: DataFrame, visits: int, k: int = 10, pack_rows: int | None = None
    ) -> DataFrame:
        """Find the `k` nearest rows in each query's `visits` best leaves, excluding its own id.

        `queries` must come from `select_valid_vectors`; those of a different dimension return no
        results. Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (the exact distance).
        Ties go to the smaller id. If a query's leaves contain too few rows, more are probed until
        it has `k` neighbours or the index is exhausted.
        Each pack holds about `pack_rows` vectors, by default `ELEMENTS_PER_PACK` / dimension.
        """
        spark = queries.sparkSession
        dim = self.tree.centres.shape[1]
        pack_rows = pack_rows or math.ceil(ELEMENTS_PER_PACK / dim)
        index = self._with_first_copies(k + 1, min(pack_rows, LARGE_LEAF_ROWS))
        leaf_to_shard = _assign_shards(index.sizes, pack_rows)
        broadcast_index = spark.sparkContext.broadcast((index.tree, index.sizes))

        def route_query(query: np.ndarray) -> list[list[int]]:
            leaves = sorted(
                leaf_to_shard.keys()
                & _select_probe_leaves(*broadcast_index.value, query, visits, k + 1)
            )
            return [
                list(shard_leaves)
                for _, shard_leaves in groupby(leaves, leaf_to_shard.get)
            ]

        def route_chunk(chunk: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    map(route_query, _to_matrix(chunk)), pa.list_(pa.list_(pa.int32()))
                )
            ]

        def search_tile(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_pack_pairs(_iter_leaf_pairs(tile), k), _CANDIDATE_ARROW_SCHEMA
            )

        queries = queries.filter(F.size("vector") == dim)
        queries = repartition_across_cores(queries.select("vec_id", "vector"), "vec_id")
        routed = with_computed_columns(
            queries, F.col("vector"), lambda: route_chunk, "bins array<array<int>>"
        )
        routed = staged(routed).select(
            "vec_id", "vector", F.explode("bins").alias("leaves")
        )
        index_rows = index.rows.select(
            "vec_id", "vector", F.array("leaf"), F.lit(False)
        )
        combined = routed.withColumn("is_query", F.lit(True)).union(index_rows)
        # Safe to broadcast: one row per leaf, and the sample size bounds the number of leaves.
        shard_lookup = F.broadcast(
            create_small_df(spark, leaf_to_shard.items(), "leaf int, shard int")
        )
        tiles = _build_tiles(
            combined.join(shard_lookup, F.col("leaves")[0] == F.col("leaf")), pack_rows
        )
        return _rank_top_k(tiles.applyInArrow(search_tile, _CANDIDATE_SCHEMA), k)

    def _with_first_copies(self, max_copies: int, leaf_rows: int) -> NeighbourIndex:
        """Keep only each vector's `max_copies` smallest ids in leaves larger than `leaf_rows`."""
        large_leaves = ", ".join(
            str(leaf) for leaf, size in self.sizes.items() if size > leaf_rows
        )
        if not large_leaves:
            return self
        in_large_leaf = F.expr(f"leaf IN ({large_leaves})")
        # Spark applies this limit map-side, so no task receives every duplicate of a vector.
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        capped = (
            self.rows.filter(in_large_leaf)
            .withColumn("turn", row_number)
            .filter(F.col("turn") <= max_copies)
        )
        rows = self.rows.filter(~in_large_leaf).union(staged(capped.drop("turn")))
        return NeighbourIndex(self.tree, rows, _count_rows_per_leaf(rows))


def _count_rows_per_leaf(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("leaf").count().collect())


def _assign_shards(leaf_sizes: dict[int, int], pack_rows: int) -> dict[int, int]:
    """Group adjacent leaves into shards of up to `pack_rows` rows; a larger leaf gets its own."""
    leaf_to_shard, shard, shard_rows = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        if shard_rows + size > pack_rows:
            shard, shard_rows = shard + 1, 0
        leaf_to_shard[leaf] = shard
        shard_rows += size
    return leaf_to_shard


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    query: np.ndarray,
    visits: int,
    min_rows: int,
) -> list[int]:
    """Return the query's `visits` best leaves, plus any more needed to cover `min_rows` rows."""
    leaves, row_count = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        row_count += leaf_sizes.get(leaf, 0)
        if len(leaves) >= visits and row_count >= min_rows:
            break
    return leaves


def _sample_by_hash(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Return the `sample_size` lowest-hash rows, pre-filtering to keep the final merge small."""
    hash_bucket: Column = F.pmod(F.xxhash64("vec_id"), F.lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
    )


def _build_tiles(vectors: DataFrame, pack_rows: int) -> GroupedData:
    """Split each shard's queries and rows into packs and group by (query pack, row pack) pair."""
    is_query = F.col("is_query")
    pack_counts = vectors.groupBy("shard").agg(
        F.ceil(F.count_if(is_query) / pack_rows).alias("query_packs"),
        F.ceil(F.count_if(~is_query) / pack_rows).alias("row_packs"),
    )
    # Safe to broadcast: there are no more shards than leaves.
    tiled = vectors.join(
        F.broadcast(staged(pack_counts.filter("query_packs > 0"))), "shard"
    )
    for side, is_on_side in ("query", is_query), ("row", ~is_query):
        n_packs = F.col(f"{side}_packs")
        hashed_pack = F.array(F.pmod(F.xxhash64("vec_id"), n_packs))
        all_packs = F.sequence(F.lit(0), n_packs - 1)
        tiled = tiled.withColumn(
            f"{side}_pack",
            F.explode(F.when(is_on_side, hashed_pack).otherwise(all_packs)),
        )
    keys = ["shard", "query_pack", "row_pack"]
    return tiled.select(*keys, "is_query", "vec_id", "vector", "leaves").groupBy(*keys)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_leaf_pairs(tile: pa.Table) -> Iterator[tuple]:
    """Yield (query ids, queries, row ids, rows) for each leaf, in bounded batches of queries."""
    packs = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    if not all(map(len, packs)):
        return
    (query_ids, queries, queries_by_leaf), (row_ids, rows, rows_by_leaf) = map(
        _unpack_vectors, packs
    )
    for leaf in queries_by_leaf.keys() & rows_by_leaf.keys():
        ids = row_ids[rows_by_leaf[leaf]]
        vectors = rows[rows_by_leaf[leaf]]
        batch_size = math.ceil(ELEMENTS_PER_BATCH / len(ids))
        for start in range(0, len(queries_by_leaf[leaf]), batch_size):
            batch = queries_by_leaf[leaf][start : start + batch_size]
            yield query_ids[batch], queries[batch], ids, vectors


def _unpack_vectors(
    pack: pa.Table,
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Return a pack's ids, its vectors and a mapping from each leaf to its row indices."""
    leaves, offsets = from_lists(pack["leaves"].combine_chunks())
    order = np.argsort(leaves)
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    by_leaf = dict(
        zip(
            unique_leaves.tolist(),
            np.split(offsets_to_row_indices(offsets)[order], starts[1:]),
        )
    )
    return (
        pack["vec_id"].to_numpy(),
        _to_matrix(pack["vector"].combine_chunks()),
        by_leaf,
    )


def _search_pack_pairs(pairs: Iterator[tuple], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top candidates across pack pairs, pre-aggregated before the shuffle."""

    def merge_buffer() -> pa.RecordBatch:
        top_k = _select_top_k(*map(np.concatenate, zip(*buffer)), k)
        return pa.record_batch(list(top_k), names=["query_id", "vec_id", "score"])

    buffer, n_buffered = [], 0
    for pair in pairs:
        buffer.append(_find_nearest_neighbours(*pair, k))
        n_buffered += len(buffer[-1][0])
        if n_buffered >= MAX_BUFFERED_CANDIDATES:
            yield merge_buffer()
            buffer, n_buffered = [], 0
    if buffer:
        yield merge_buffer()


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Shortlist by matrix product, allowing for rounding error, then rerank by exact distance."""
    query_norms = (queries**2).sum(axis=1)[:, None]
    row_norms = (rows**2).sum(axis=1)
    approx_sq_dists = query_norms + row_norms - 2 * queries @ rows.T
    kth = min(k, len(rows) - 1)
    threshold = np.partition(approx_sq_dists, kth, axis=1)[:, [kth]] + 1e-10 * (
        query_norms + row_norms.max()
    )
    query_idx, row_idx = np.nonzero(
        ~(approx_sq_dists > threshold) & (query_ids[:, None] != row_ids)
    )
    scores = np.empty(len(query_idx))
    batch_size = max(1, ELEMENTS_PER_BATCH // rows.shape[1])
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        scores[batch] = np.sqrt(
            ((queries[query_idx[batch]] - rows[row_idx[batch]]) ** 2).sum(axis=1)
        )
    return _select_top_k(query_ids[query_idx], row_ids[row_idx], scores, k)


def _select_top_k(
    query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((row_ids, scores, query_ids))
    order = order[rank_in_run(query_ids[order]) < k]
    return query_ids[order], row_ids[order], scores[order]
