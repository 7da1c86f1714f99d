"""Verify the links between signed sets, without ever listing all pairs of a group.

The holders of a signature are led by the smallest of them, and all sets with one leader form a
cohort, so every link lies within a cohort. Cohorts are cut into tiles of bounded size, in which
sets that share a signature are verified exactly.

`sets` has `doc_id`, `size`, the `tokens` that other sets have too, and `signatures`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from purser.llm.arrays import (
    distinct,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from purser.llm.components import connected_components
from purser.llm.frames import IDS_PER_TASK, Workspace, salted_join

BLOCK_TOKENS = 1 << 18
SETS_PER_TASK = 1_000


def find_linked_components(
    sets: DataFrame, percent: int, block_tokens: int, work: Workspace
) -> DataFrame:
    """`doc_id` and `component_id` of the sets that reach a smaller one through links.

    Each set is first verified against its smallest leader, which settles large groups in linear
    work. Tiles then look only for links between different classes.
    """
    cohorts = _assign_cohorts(sets, work)
    sets = sets.drop("signatures")
    stars = connected_components(_find_leader_links(cohorts, sets, percent), work)
    members = cohorts.join(stars, "doc_id", "left")
    members = work.stage(
        members.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, percent, spanning=True).drop("similarity")

    tiles = _build_tiles(members, sets, block_tokens, work)
    bridges = work.stage(tiles.applyInArrow(verify, "doc_id long, other_id long"))
    return (
        stars if bridges.isEmpty() else connected_components(stars.union(bridges), work)
    )


def find_all_links(
    sets: DataFrame, percent: int, block_tokens: int, work: Workspace
) -> DataFrame:
    """Every link once: `doc_id`, the smaller `other_id`, and their `similarity`."""

    def verify(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, percent, spanning=False)

    members = _assign_cohorts(sets, work).withColumn("component_id", F.col("doc_id"))
    tiles = _build_tiles(members, sets.drop("signatures"), block_tokens, work)
    return tiles.applyInArrow(
        verify, "doc_id long, other_id long, similarity double"
    ).distinct()


def _is_similar(overlap, size, other_size, percent: int):
    """The link test in whole numbers, for columns and arrays alike."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _assign_cohorts(sets: DataFrame, work: Workspace) -> DataFrame:
    """Each set under each of its `leader`s, with the `signatures` that put it there."""
    weight = F.size("tokens").alias("weight")
    postings = sets.select("doc_id", weight, F.explode("signatures").alias("signature"))
    holders = postings.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("uses")
    )
    leaders = work.stage(holders.filter("uses > 1"))
    return work.stage(
        salted_join(postings, leaders, "signature", "doc_id", IDS_PER_TASK)
        .groupBy("leader", "doc_id", "weight")
        .agg(F.collect_list("signature").alias("signatures"))
    )


def _find_leader_links(cohorts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The verified links of sets to the smallest set that they share a signature with."""
    pairs = (
        cohorts.filter("leader < doc_id")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
    )
    leaders = pairs.groupBy("leader").agg(F.count("*").alias("uses"))
    leaders = leaders.join(
        sets.toDF("leader", "leader_size", "leader_tokens"), "leader"
    )
    both = salted_join(
        pairs.join(sets, "doc_id"), leaders, "leader", "doc_id", SETS_PER_TASK
    )
    overlap = F.size(F.array_intersect("tokens", "leader_tokens")).cast("long")
    similar = _is_similar(overlap, F.col("size"), F.col("leader_size"), percent)
    return both.filter(similar).select("doc_id", "leader")


def _build_tiles(
    members: DataFrame, sets: DataFrame, block_tokens: int, work: Workspace
) -> GroupedData:
    """The sets of unsettled cohorts, each in every pair of blocks where it may find a new link.

    A cohort's largest class needs no look at itself, so its blocks come after the open ones and
    pair only with those.
    """
    classes = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("uses")
    )
    cohorts = classes.groupBy("leader").agg(
        F.max(F.struct("weight", "component_id")).alias("largest"),
        F.sum("weight").alias("total"),
        F.sum("uses").alias("uses"),
    )
    unsettled = work.stage(cohorts.filter("total > largest.weight"))
    rows = salted_join(members, unsettled, "leader", "doc_id", SETS_PER_TASK).join(
        sets, "doc_id"
    )

    settled = F.when(F.col("total") > block_tokens, F.col("largest.weight")).otherwise(
        0
    )
    n_settled = F.ceil(settled / block_tokens)
    n_open = F.ceil((F.col("total") - settled) / block_tokens)
    is_settled = (settled > 0) & (
        F.col("component_id") == F.col("largest.component_id")
    )
    lot = F.xxhash64("doc_id")
    block = F.when(is_settled, n_open + F.pmod(lot, n_settled)).otherwise(
        F.pmod(lot, n_open)
    )
    partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    other = F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("other")
    tile = F.array(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    needed = ["leader", "component_id", "size", "tokens", "signatures"]
    dealt = rows.select(*needed, block.alias("block"), other)
    return dealt.select(*needed, tile).groupBy("leader", "tile")


def _find_tile_links(rows: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """The links between the classes in a tile; if `spanning`, only enough to connect them."""
    tile = _Tile(rows.combine_chunks().to_batches()[0], percent)
    classes, label = np.unique(rows["component_id"].to_numpy(), return_inverse=True)
    links = [(classes[:0], classes[:0], np.empty(0))]
    unprobed = np.ones(len(label), bool)
    for probe in np.flatnonzero(label != np.bincount(label).argmax()):
        unprobed[probe] = False
        others, similarity = tile.similar_to(probe, unprobed & (label != label[probe]))
        if len(others):
            joined, first = np.unique(label[others], return_index=True)
            own = classes[label[probe]]
            theirs = classes[joined]
            links.append(
                (np.maximum(own, theirs), np.minimum(own, theirs), similarity[first])
            )
            if spanning:
                label[np.isin(label, joined)] = label[probe]
    return pa.table(
        list(map(np.concatenate, zip(*links))), ["doc_id", "other_id", "similarity"]
    )


class _Tile:
    """The sets of one tile, indexed by signature."""

    def __init__(self, rows: pa.RecordBatch, percent: int) -> None:
        self.percent = percent
        self.sizes = rows["size"].to_numpy()
        tokens, self.token_offsets = from_lists(rows["tokens"])
        vocabulary, self.codes = np.unique(tokens, return_inverse=True)
        self.shared = np.diff(self.token_offsets)
        self.marked = np.zeros(len(vocabulary), np.int32)
        signed, self.signed_offsets = from_lists(rows["signatures"])
        _, self.buckets, self.counts = np.unique(
            signed, return_inverse=True, return_counts=True
        )
        self.holders = offsets_to_row_indices(self.signed_offsets)[
            np.argsort(self.buckets)
        ]
        self.holder_offsets = lengths_to_offsets(self.counts)

    def similar_to(
        self, probe: int, among: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The flagged sets that share a signature with one and link to it, and how similar."""
        size = self.sizes[probe]
        at_most = np.minimum(self.shared, self.shared[probe])
        among = among & _is_similar(at_most, self.sizes, size, self.percent)
        if not among.any():
            return np.empty(0, np.int64), np.empty(0)
        buckets = self.buckets[
            self.signed_offsets[probe] : self.signed_offsets[probe + 1]
        ]
        others = self.holders[
            concat_ranges(self.holder_offsets[buckets], self.counts[buckets])
        ]
        others = distinct(others[among[others]])

        own = self.codes[self.token_offsets[probe] : self.token_offsets[probe + 1]]
        self.marked[own] = 1
        common = self.marked[
            self.codes[concat_ranges(self.token_offsets[others], self.shared[others])]
        ]
        self.marked[own] = 0
        overlap = np.add.reduceat(
            common, lengths_to_offsets(self.shared[others])[:-1], dtype=np.int64
        )
        linked = _is_similar(overlap, self.sizes[others], size, self.percent)
        return others[linked], (overlap / (self.sizes[others] + size - overlap))[linked]
