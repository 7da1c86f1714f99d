"""Exact Jaccard similarity self-join on word shingles, returning pairs or connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. A frequency filter counts every shingle in the corpus. Shingles that occur once cannot be in an
   intersection, so each set is reduced to its size and repeated shingles, and most sets are pruned.
3. The remaining sets get signatures from `combination_prefix` and are verified by `set_links`.

Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.arrays import distinct, mix64, run_offsets
from purser.llm.combination_prefix import CLASS_COUNTS, signatures
from purser.llm.exchange import (
    BLOCK_SCHEMA,
    FULL_BATCH_FAN_OUT,
    Exchange,
    estimate_task_count,
)
from purser.llm.frames import (
    IDS_PER_TASK,
    Workspace,
    iter_chunks,
    select_id_and_text,
    filter_by_keys,
    salted_join,
)
from purser.llm.set_links import BLOCK_TOKENS, find_all_links, find_linked_components
from purser.llm.sieve import KeyFrequencyFilter
from purser.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from purser.runtime import staged

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8")])
# `value` is a repeated shingle of the document, or the size of its set when `count` is 0.
_DOC_STAT_DTYPE = np.dtype([("doc_id", "<i8"), ("value", "<u8"), ("count", "u1")])


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id).

    A document's set is its distinct `width`-word shingles, split on ASCII whitespace with A-Z
    lowercased; a shorter text forms one shingle. Two sets are linked if their Jaccard similarity is
    at least `percent` percent. A null or blank text has an empty set and is never linked. Rows with
    a null id are dropped; for duplicate ids, the text with the lowest hash is used. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    with Workspace(docs.sparkSession, "jaccard") as work:
        digests, representatives, sets = _index(texts, width, percent, work)
        components = find_linked_components(sets, percent, block_tokens, work)
        root = F.coalesce("component_id", "doc_id").alias("root")
        roots = representatives.join(components, "doc_id", "left").select(
            "digest", "uses", root
        )
        component_id = F.when(F.col("size") > 0, F.col("root")).otherwise(
            F.col("doc_id")
        )
        return staged(
            salted_join(digests, roots, "digest", "doc_id", IDS_PER_TASK).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return the edges of `similarity_classes`: `doc_id`, a smaller `other_id`, and `similarity`.

    A document whose set duplicates an earlier one is paired only with the first document that has
    that set. Every link between distinct sets is returned, so unlike `similarity_classes`, the
    output is quadratic in the size of a near-duplicate group.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    with Workspace(docs.sparkSession, "jaccard") as work:
        digests, representatives, sets = _index(texts, width, percent, work)
        first_docs = representatives.filter("size > 0").selectExpr(
            "digest", "uses", "doc_id AS other_id"
        )
        exact_pairs = salted_join(digests, first_docs, "digest", "doc_id", IDS_PER_TASK)
        exact_pairs = exact_pairs.filter("doc_id > other_id").select(
            "doc_id", "other_id", F.lit(1.0)
        )
        return staged(
            find_all_links(sets, percent, block_tokens, work).union(exact_pairs)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_classes` cluster, unchanged."""
    clusters = similarity_classes(docs, width, percent)
    ids_to_drop = clusters.filter("doc_id != component_id").select("doc_id")
    retained_df = filter_by_keys(
        docs.filter(F.col("doc_id").isNotNull()), ids_to_drop, "anti"
    )
    duplicate_ids = staged(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_df
    min_hash_row = F.min_by(
        F.struct("*"), F.xxhash64(F.coalesce("text", F.lit("")))
    ).alias("row")
    deduplicated_df = (
        filter_by_keys(retained_df, duplicate_ids, "semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select("row.*")
    )
    return filter_by_keys(retained_df, duplicate_ids, "anti").union(deduplicated_df)


def _index(
    texts: DataFrame, width: int, percent: int, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document digests, each digest's first document and `uses`, and the signature sets."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    row_digests = work.stage(_compute_set_digests(texts, width))
    min_hash_row = F.min(F.struct("text_hash", "size", "digest")).alias("row")
    digests = row_digests.groupBy("doc_id").agg(min_hash_row).select("doc_id", "row.*")
    representatives = work.stage(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            F.min("size").alias("size"),
            F.count("*").alias("uses"),
        )
    )
    join_keys = ["doc_id", "text_hash"]
    duplicates = work.stage(
        row_digests.join(representatives, join_keys, "anti").select(join_keys)
    )
    sets = _build_signature_sets(
        filter_by_keys(texts, duplicates, "anti"), representatives, width, percent
    )
    return digests, representatives, work.stage(sets)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = WordBatch.of(texts, WHITESPACE_LOWER_TABLE).shingles(width)
    return [distinct(shingles[low:high]) for low, high in pairwise(offsets.tolist())]


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and 128-bit digest of each row's shingle set."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _build_shingle_sets(chunk["text"], width)
            stats = {
                "size": list(map(len, sets)),
                "digest": list(map(xxhash.xxh128_digest, sets)),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "text_hash")} | stats
            )

    return texts.mapInArrow(
        digest_batches, "doc_id long, text_hash long, size long, digest binary"
    )


def _build_signature_sets(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the repeated shingles and signatures of each set that could reach the threshold.

    Set sizes and shingle counts are partitioned by `doc_id`, so one task handles each document.
    """

    def build_postings(chunk: pa.RecordBatch) -> np.ndarray:
        sets = _build_shingle_sets(chunk["text"], width)
        records = np.empty(sum(map(len, sets)), _POSTING_DTYPE)
        records["key"] = np.concatenate(sets)
        records["doc_id"] = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, sets)))
        return records

    def send_stats(
        doc_ids: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        stats = np.empty(len(doc_ids), _DOC_STAT_DTYPE)
        stats["doc_id"], stats["value"], stats["count"] = doc_ids, values, counts
        return doc_exchange.send(stats)

    def send_counts(records: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return send_stats(records["doc_id"], records["key"], counts)

    def send_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield send_stats(
                *(values.to_numpy() for values in batch.columns), np.zeros(len(batch))
            )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if arrays := [
            doc_exchange.open(block) for batch in batches for block in batch["block"]
        ]:
            yield _build_signature_batch(np.concatenate(arrays), percent)

    num_tasks = estimate_task_count(
        texts.sparkSession, _POSTING_DTYPE, sizes.agg(F.sum("size")).first()[0] or 0
    )
    shingle_exchange = Exchange(
        _POSTING_DTYPE, itemgetter("key"), num_tasks, FULL_BATCH_FAN_OUT
    )
    frequency_filter = KeyFrequencyFilter(shingle_exchange, ceiling=CLASS_COUNTS[-1])
    doc_exchange = Exchange(
        _DOC_STAT_DTYPE, lambda stats: mix64(stats["doc_id"].view(np.uint64)), num_tasks
    )
    blocks = frequency_filter.repeated(
        texts, build_postings, send_counts, BLOCK_SCHEMA
    ).union(sizes.select("doc_id", "size").mapInArrow(send_sizes, BLOCK_SCHEMA))
    schema = "doc_id long, size long, tokens array<long>, signatures array<long>"
    return doc_exchange.deliver(blocks).mapInArrow(compute_signatures, schema)


def _build_signature_batch(stats: np.ndarray, percent: int) -> pa.RecordBatch:
    """Build the `_build_signature_sets` output rows for the documents in one partition."""
    stats = stats.take(np.argsort(stats["doc_id"]))
    offsets = run_offsets(stats["doc_id"])
    size_records = stats.compress(stats["count"] == 0)
    sizes = size_records["value"].astype(np.int64)
    tokens = []
    doc_signatures = []
    candidates = np.flatnonzero(
        100 * (np.diff(offsets) - 1) >= percent * np.maximum(sizes, 1)
    )
    for doc_idx in candidates:
        doc_stats = stats[offsets[doc_idx] : offsets[doc_idx + 1]]
        doc_stats = doc_stats.compress(doc_stats["count"] > 0)
        keys, first_idx = np.unique(doc_stats["value"], return_index=True)
        tokens.append(keys.view("i8"))
        doc_signatures.append(
            signatures(
                keys, doc_stats["count"][first_idx], int(sizes[doc_idx]), percent
            ).view("i8")
        )
    list_columns = (
        pa.array(values, pa.list_(pa.int64())) for values in (tokens, doc_signatures)
    )
    names = ["doc_id", "size", "tokens", "signatures"]
    return pa.record_batch(
        [size_records["doc_id"][candidates], sizes[candidates], *list_columns], names
    )
