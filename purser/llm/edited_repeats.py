"""Exhaustive search for edited repeats that are not found in any hub document.

Each unresolved subsequence is probed at a few shingles, chosen so that any source must contain at
least one, and is paired with every earlier document that contains a probe. Candidates are processed
in batches of increasing size, so the search stops early for fully resolved documents. The pair
count is quadratic in the size of a near-duplicate group, so pairs are never shuffled: unresolved
documents with similar probes are grouped into a cohort, which is compared with its candidates in
tiles. A batch with too many pairs is split into passes over subsets of its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.alignment import MAX_GAP, PASSAGE_SCHEMA
from purser.llm.arrays import (
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    sliding_reduce,
    stable_argsort,
)
from purser.llm.bundles import (
    BundleCodec,
    Records,
    assign_buckets,
    choose_bucket_count,
    group_by_bucket,
    hash_partitioner,
    take_records,
)
from purser.llm.frames import MAX_BROADCAST_ROWS, Workspace, iter_chunks, filter_by_keys
from purser.llm.open_subsequences import UnresolvedSubsequences
from purser.llm.shared_shingles import OCCURRENCES, SharedShingles, replicate_to_buckets
from purser.llm.source_search import hash_doc_ids, find_maximal_passages
from purser.operators.ranking import number_rows

if TYPE_CHECKING:
    from purser.llm.passages import PassageRule

SHINGLES_AT_ONCE = 1 << 16
BYTES_PER_SHINGLE = 6
TILE_SIDE = 512
DOCS_PER_COHORT = 256
FIRST_BATCH = 32
BATCH_GROWTH = 512
PAIRS_PER_PASS = 1_000_000
# For a large corpus, the per-pass limit scales up to one pair per this many repeated shingles.
SHINGLES_PER_PAIR = 2

# Number of bits in a cohort bitmask. Cohorts that share a bit add work but never lose a passage.
_MARKS = 61
_PROBES = pa.list_(
    pa.struct({"place": pa.int32(), "key": pa.int64(), "count": pa.int64()})
)
_OPEN = pa.schema(
    dict.fromkeys(["doc_id", "origin"], pa.int64())
    | {
        "shingles": pa.list_(pa.int64()),
        "spans": pa.list_(pa.list_(pa.int64())),
        "probes": _PROBES,
    }
)
_SPANS = BundleCodec(doc_id="<i8", start="<i4", end="<i4")
_PLACES = BundleCodec(key="<i8", doc_id="<i8", place="<i4")
# A band is `_MARKS` consecutive cohorts, so a band and a mask bit uniquely identify a cohort.
_WANTED = BundleCodec(
    key="<i8", count="<i8", band="<i4", having="<i8", probing="<i8", last="<i8"
)
_HELD = BundleCodec(doc_id="<i8", place="<i4", band="<i4", having="<i8", probing="<i8")


def with_edited_repeats(
    passages: DataFrame,
    windows: DataFrame,
    texts: DataFrame,
    rule: PassageRule,
    work: Workspace,
) -> DataFrame:
    """Extend `passages` with matches between unresolved subsequences and earlier documents."""
    shingles = _find_repeated_shingles(windows, texts, rule, work)
    docs = _find_unresolved_documents(shingles, passages, rule)

    def run_pass(pass_docs: DataFrame, turns: range) -> DataFrame:
        hubs = work.stage(_promising(pass_docs, shingles, turns, rule))
        return work.stage(_searched(pass_docs, hubs, texts, turns, rule, work))

    max_pairs_per_pass = max(PAIRS_PER_PASS, shingles.size // SHINGLES_PER_PAIR)
    probe_frequency = F.array_max("probes.count")
    low, high = 0, FIRST_BATCH
    while True:
        docs = work.stage(docs)
        pairs_per_doc = F.least(probe_frequency, F.lit(high)) - low
        max_frequency, expected_pairs = docs.agg(
            F.max(probe_frequency), F.sum(pairs_per_doc)
        ).first()
        if max_frequency is None:
            return passages
        num_passes = math.ceil(expected_pairs / max_pairs_per_pass)
        cohort_docs = docs.join(_assign_cohorts(docs, num_passes, work), "doc_id")
        subsets = (
            cohort_docs.where(F.col("cohort") % num_passes == i)
            for i in range(num_passes)
        )
        new_passages = reduce(
            DataFrame.union, (run_pass(df, range(low, high)) for df in subsets)
        )
        passages = passages.union(
            work.stage(_drop_contained_passages(new_passages, passages))
        )
        if max_frequency <= high:
            return passages
        docs = _filter_unresolved(docs.where(probe_frequency > high), passages, rule)
        low, high = high, high * BATCH_GROWTH


def _find_repeated_shingles(
    windows: DataFrame, texts: DataFrame, rule: PassageRule, work: Workspace
) -> SharedShingles:
    """Find repeated shingles among the distinct texts that collide under enough hash functions."""
    # Hash functions map to bits modulo 64, so with more than 64 this count is an upper bound.
    num_functions = F.bit_count(F.expr("bit_or(shiftleft(1L, function))")) * math.ceil(
        rule.functions / 64
    )
    function_counts = windows.groupBy("doc_id").agg(num_functions.alias("functions"))
    colliding_ids = work.stage(
        function_counts.where(F.col("functions") >= rule.required).select("doc_id")
    )
    by_text_hash = filter_by_keys(texts, colliding_ids, "semi").groupBy(
        F.unhex(F.sha2("text", 256))
    )
    unique_docs = by_text_hash.agg(
        F.min("doc_id").alias("doc_id"), F.max(F.octet_length("text")).alias("size")
    )
    unique_docs = work.stage(unique_docs.select("doc_id", "size"))
    estimated_shingles = (
        unique_docs.agg(F.sum("size")).first()[0] or 0
    ) // BYTES_PER_SHINGLE
    return SharedShingles.of(
        filter_by_keys(texts, unique_docs.select("doc_id"), "semi"),
        estimated_shingles,
        rule,
        work,
    )


def _find_unresolved_documents(
    shingles: SharedShingles, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the documents that have an unresolved subsequence, with the `_OPEN` schema.

    The `probes`, and the shingles reachable by chaining from them, are selected once and reused.
    `origin` is the first document that contains the most frequent probe.
    """

    def select_probes(occurrence_bundles: pa.Table, span_bundles: pa.Table) -> pa.Table:
        records, matches = OCCURRENCES.unpack(occurrence_bundles), _SPANS.unpack(
            span_bundles
        )
        records, matches = take_records(
            records, _argsort_by_position(records)
        ), take_records(matches, np.argsort(matches["doc_id"]))
        source_counts = np.where(
            records["first"] < records["doc_id"], records["count"], 0
        )
        triples = np.stack([records["place"], records["key"], source_counts], axis=1)
        all_spans = np.stack([matches["start"], matches["end"]], axis=1)
        rows = []
        for low, high in pairwise(run_offsets(records["doc_id"]).tolist()):
            if high - low < int(rule.similarity * rule.span):
                continue
            doc_id = records["doc_id"][low]
            bounds = (
                matches["doc_id"].searchsorted(doc_id, side)
                for side in ("left", "right")
            )
            spans = sorted(set(map(tuple, all_spans[slice(*bounds)].tolist())))
            if unresolved := UnresolvedSubsequences(triples[low:high], spans, rule):
                probes = list(unresolved.probes())
                _, most_frequent_key = max((count, key) for _, key, count in probes)
                origin = records["first"][
                    low + np.argmax(records["key"][low:high] == most_frequent_key)
                ]
                row = doc_id, origin, unresolved.needed_shingles(), spans, probes
                rows.append(dict(zip(_OPEN.names, row)))
        return pa.Table.from_pylist(rows, _OPEN)

    num_buckets = choose_bucket_count(passages, shingles.size)
    occurrences_df = OCCURRENCES.from_bundles(
        shingles.bundles, hash_partitioner("doc_id", num_buckets)
    )
    spans_df = _SPANS.from_rows(passages, hash_partitioner("doc_id", num_buckets))
    cogrouped = group_by_bucket(occurrences_df, num_buckets).cogroup(
        group_by_bucket(spans_df, num_buckets)
    )
    return cogrouped.applyInArrow(select_probes, from_arrow_schema(_OPEN))


def _filter_unresolved(
    docs: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep the `docs` that still have an unresolved subsequence given the current `passages`."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles", 3 * SHINGLES_AT_ONCE):
            rows = zip(chunk["shingles"], chunk["spans"].to_pylist())
            unresolved = (
                UnresolvedSubsequences(triples.values.to_numpy(), spans, rule)
                for triples, spans in rows
            )
            yield chunk.filter([*map(bool, unresolved)])

    spans_df = passages.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    docs = docs.drop("spans").join(spans_df, "doc_id", "left").select(*_OPEN.names)
    return docs.mapInArrow(filter_batches, from_arrow_schema(_OPEN))


def _assign_cohorts(docs: DataFrame, num_passes: int, work: Workspace) -> DataFrame:
    """Assign each document a `cohort`, keeping documents with the same `origin` together.

    A candidate is replicated to every cohort it matches, so the cohort count is kept to a minimum.
    """
    origins = docs.select("doc_id", "origin")
    num_docs = origins.count()
    num_cohorts = max(num_passes, num_docs // DOCS_PER_COHORT)
    ranked = number_rows(origins, [F.col("origin"), F.col("doc_id")], {"rank": []})
    cohort = F.expr(f"int(rank * {num_cohorts} div {num_docs})")
    cohorts = work.stage(ranked.select("doc_id", cohort.alias("cohort")))
    return F.broadcast(cohorts) if num_docs <= MAX_BROADCAST_ROWS else cohorts


def _promising(
    docs: DataFrame, shingles: SharedShingles, turns: range, rule: PassageRule
) -> DataFrame:
    """Find each cohort's candidate sources among the earlier documents in the batch `turns`.

    A candidate must contain one of the cohort's probes within a long enough run of its shingles.
    This filters out the many documents that only share a common phrase by chance.
    """
    num_key_buckets = shingles.buckets
    num_doc_buckets = choose_bucket_count(docs, shingles.size)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles"):
            yield from _WANTED.pack(
                *replicate_to_buckets(_build_probe_requests(chunk), num_key_buckets)
            ).to_batches()

    def match_requests(requests: pa.Table, postings: pa.Table) -> pa.Table:
        matches = _match_probe_requests(
            _WANTED.unpack(requests), _PLACES.unpack(postings), turns
        )
        return _HELD.pack(matches, assign_buckets(matches["doc_id"], num_doc_buckets))

    def select_candidates(matches: pa.Table) -> pa.Table:
        return _find_cohort_hub_pairs(_HELD.unpack(matches), rule.span)

    probes_df = docs.select(
        "doc_id", "cohort", "shingles", F.col("probes.place").alias("probed")
    )
    grouped_requests = group_by_bucket(
        probes_df.mapInArrow(emit_requests, _WANTED.schema), num_key_buckets
    )
    grouped_postings = group_by_bucket(
        shingles.bundles.drop("count", "first"), num_key_buckets
    )
    matches_df = grouped_requests.cogroup(grouped_postings).applyInArrow(
        match_requests, _HELD.schema
    )
    return group_by_bucket(matches_df, num_doc_buckets).applyInArrow(
        select_candidates, "cohort int, doc_id long"
    )


def _build_probe_requests(docs: pa.RecordBatch) -> Records:
    """Build `_WANTED` records for the shingles of `docs` that also occur in earlier documents."""
    values, offsets = from_lists(docs["shingles"])
    row, (positions, keys, counts) = (
        offsets_to_row_indices(offsets // 3),
        values.reshape(-1, 3).T,
    )
    probes, probe_offsets = from_lists(docs["probed"])
    is_probe = np.zeros(len(row), bool)
    is_probe[
        np.searchsorted(
            row << 32 | positions,
            offsets_to_row_indices(probe_offsets) << 32 | probes,
            "right",
        )
        - 1
    ] = True
    bands, bits = np.divmod(docs["cohort"].to_numpy().astype(np.int64), _MARKS)
    masks = (1 << bits)[row]
    doc_ids = docs["doc_id"].to_numpy()[row]
    requests = {"key": keys, "count": counts, "band": bands[row], "last": doc_ids}
    return _merge_probe_requests(
        take_records(
            requests | {"having": masks, "probing": masks * is_probe}, counts > 0
        )
    )


def _merge_probe_requests(requests: Records) -> Records:
    """Aggregate to one `_WANTED` record per key and band, sorted by unsigned key."""
    order = np.argsort(requests["band"], kind="stable")
    requests = take_records(
        requests, order[stable_argsort(requests["key"][order].view(np.uint64))]
    )
    starts = run_offsets(requests["key"], requests["band"])[:-1]
    reducers = {"having": np.bitwise_or, "probing": np.bitwise_or, "last": np.maximum}
    merged = {
        name: ufunc.reduceat(requests[name], starts) for name, ufunc in reducers.items()
    }
    return take_records(requests, starts) | merged


def _match_probe_requests(
    requests: Records, postings: Records, turns: range
) -> Records:
    """Join `postings` to `requests` on key, with a `_HELD` record per band probing in `turns`."""
    requests = _merge_probe_requests(requests)
    key_offsets = run_offsets(requests["key"])
    starts = key_offsets[:-1]
    probes = np.flatnonzero(requests["probing"])
    key_idx = np.searchsorted(
        requests["key"][starts].view(np.uint64), postings["key"].view(np.uint64)
    )
    row = np.flatnonzero(key_idx < len(starts))
    row = row[requests["key"][starts][key_idx[row]] == postings["key"][row]]
    row = row[
        postings["doc_id"][row]
        < np.maximum.reduceat(requests["last"], starts)[key_idx[row]]
    ]
    key_idx = key_idx[row]
    probe_offsets = np.searchsorted(probes, key_offsets)
    band_counts = np.diff(probe_offsets)[key_idx]
    probed = np.flatnonzero(band_counts)
    slots = (
        hash_doc_ids(postings["doc_id"][row[probed]])
        % requests["count"][starts][key_idx[probed]]
    )
    band_counts[probed[(slots < turns.start) | (slots >= turns.stop)]] = 0
    repeats = np.maximum(band_counts, 1)
    is_active = (band_counts > 0).repeat(repeats)
    probe_idx = probes[concat_ranges(probe_offsets[key_idx], band_counts)]
    matches = {
        name: postings[name][row].repeat(repeats) for name in ("doc_id", "place")
    }
    matches["having"] = np.bitwise_or.reduceat(requests["having"], starts)[
        key_idx
    ].repeat(repeats)
    for name in "band", "probing":
        matches[name] = np.zeros(len(is_active), requests[name].dtype)
        matches[name][is_active] = requests[name][probe_idx]
    return matches


def _find_cohort_hub_pairs(matches: Records, span: int) -> pa.Table:
    """Return candidate (`cohort`, `doc_id`) pairs, given all `_HELD` records for a set of hubs."""
    matches = take_records(matches, np.argsort(matches["doc_id"]))
    offsets = run_offsets(matches["doc_id"])
    has_probe = np.bitwise_or.reduceat(matches["probing"], offsets[:-1]) != 0
    matches = take_records(matches, has_probe.repeat(np.diff(offsets)))
    offsets = run_offsets(matches["doc_id"])
    triples = np.stack(
        [matches["place"], matches["having"], matches["probing"]], axis=1
    )
    hub_idx = offsets_to_row_indices(offsets)
    masks = np.zeros(len(offsets) - 1, np.int64)
    for hub_slice in slice_by_weight(np.diff(offsets), SHINGLES_AT_ONCE):
        bounds = offsets[hub_slice.start : hub_slice.stop + 1]
        chunk = triples[bounds[0] : bounds[-1]]
        masks[hub_slice] = _anchored_cohort_masks(chunk, 3 * (bounds - bounds[0]), span)
    masks = matches["probing"] & masks[hub_idx]
    hub_band = hub_idx << 32 | matches["band"]
    row = np.flatnonzero(masks)
    row = row[np.argsort(hub_band[row])]
    starts = run_offsets(hub_band[row])[:-1]
    masks = np.bitwise_or.reduceat(masks[row], starts).astype("<i8").view(np.uint8)
    group_idx, bit = np.divmod(
        np.flatnonzero(np.unpackbits(masks, bitorder="little")), 64
    )
    row = row[starts[group_idx]]
    cohorts = (matches["band"][row] * _MARKS + bit).astype(np.int32)
    return pa.table({"cohort": cohorts, "doc_id": matches["doc_id"][row]})


def _anchored_cohort_masks(
    values: np.ndarray, offsets: np.ndarray, span: int
) -> np.ndarray:
    """Return, per hub, a bitmask of the cohorts with a probe in a shared run of at least `span`.

    Each shingle has three values: its position and bitmasks of the cohorts that have and probe it.
    """
    triples = values.reshape(-1, 3)
    hub_prefix = offsets_to_row_indices(offsets // 3) << 32
    positions, having, probing = triples[np.argsort(hub_prefix | triples[:, 0])].T
    window_size = span + MAX_GAP - 1
    positions = (
        window_size
        + np.minimum(np.diff(hub_prefix | positions, prepend=0), MAX_GAP + 1).cumsum()
    )
    masks = np.zeros(positions[-1] + MAX_GAP + window_size, np.int64)
    np.bitwise_or.at(masks, positions + MAX_GAP - 1, having)
    starts_long_run = sliding_reduce(
        np.bitwise_and, sliding_reduce(np.bitwise_or, masks, MAX_GAP), window_size
    )
    in_long_run = sliding_reduce(np.bitwise_or, starts_long_run, window_size)[
        positions + 1 - window_size
    ]
    return np.bitwise_or.reduceat(in_long_run & probing, offsets[:-1] // 3)


def _searched(
    docs: DataFrame,
    hubs: DataFrame,
    texts: DataFrame,
    turns: range,
    rule: PassageRule,
    work: Workspace,
) -> DataFrame:
    """Find passages shared by each cohort and its `hubs`, in tiles of about `TILE_SIDE` hubs."""

    def search_tile(tile_docs: pa.Table, tile_hubs: pa.Table) -> pa.Table:
        return find_maximal_passages(tile_docs, tile_hubs, turns, rule)

    required_ids = docs.select("doc_id").union(hubs.select("doc_id"))
    texts = work.stage(filter_by_keys(texts, required_ids, "semi"))
    num_tiles = F.ceil(F.count("*") / TILE_SIDE).alias("columns")
    tile_counts = work.stage(hubs.groupBy("cohort").agg(num_tiles))
    tile_index = F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1))
    docs = (
        docs.join(texts, "doc_id")
        .join(tile_counts, "cohort")
        .withColumn("column", tile_index)
    )
    hubs = hubs.join(tile_counts, "cohort").withColumn(
        "column", F.pmod(F.xxhash64("doc_id"), "columns")
    )
    hubs = hubs.join(texts, "doc_id")
    # Set the partition count explicitly, or Spark would coalesce small but compute-heavy tiles.
    num_partitions = tile_counts.agg(F.sum("columns")).first()[0] or 1
    tile_keys = ["cohort", "column"]
    docs, hubs = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys)
        for df in (docs, hubs)
    )
    tiles = docs.groupBy(*tile_keys).cogroup(hubs.groupBy(*tile_keys))
    return tiles.applyInArrow(search_tile, from_arrow_schema(PASSAGE_SCHEMA))


def _drop_contained_passages(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the new passages that are not contained in another passage of the same document."""
    combined_df = existing_df.withColumn("new", F.lit(False)).union(
        new_df.withColumn("new", F.lit(True))
    )
    sort_cols = (
        "start",
        F.desc("end"),
        "new",
        "source_doc_id",
        "source_start",
        "source_end",
    )
    window = Window.partitionBy("doc_id").orderBy(*sort_cols)
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    maximal_df = combined_df.withColumn("reach", max_prior_end).where(
        "new AND (reach IS NULL OR reach < end)"
    )
    return maximal_df.drop("new", "reach")


def _argsort_by_position(shingles: Records) -> np.ndarray:
    """Argsort by document and position, breaking ties from duplicate document ids by key."""
    sort_keys = (
        np.unique(shingles["doc_id"], return_inverse=True)[1] << 32 | shingles["place"]
    )
    order = np.argsort(sort_keys)
    return (
        order
        if np.diff(sort_keys[order]).all()
        else np.lexsort([shingles["key"], sort_keys])
    )
