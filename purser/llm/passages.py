"""Find and remove exact and near-duplicate passages across documents.

Each document is reduced to its compact windows under several hash functions, and a frequency
filter drops windows whose min-hash is unique. Each remaining window is first paired with two hubs,
the first and last documents with its min-hash, so a passage in a million documents generates two
million pairs. Pairs that collide on one subsequence under enough hash functions are verified
against their texts. Passages that match only the last document go through the same steps among
themselves. Exact duplicates that appear in no hub are then found by `leftovers`, and
near-duplicates by `edited_repeats`, which checks every earlier document that could be a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.alignment import PASSAGE_SCHEMA, Aligner
from purser.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_by_weight,
    stable_argsort,
    to_lists,
)
from purser.llm.bundles import (
    BundleCodec,
    Records,
    assign_buckets,
    choose_bucket_count,
    group_by_bucket,
    count_records,
    hash_partitioner,
    take_records,
)
from purser.llm.compact_windows import (
    WINDOW,
    count_colliding_functions,
    compact_windows,
)
from purser.llm.edited_repeats import with_edited_repeats
from purser.llm.exchange import Exchange, estimate_task_count
from purser.llm.frames import (
    Workspace,
    iter_chunks,
    select_id_and_text,
    filter_by_keys,
    salted_join,
)
from purser.llm.leftovers import find_residual_pairs, find_residual_ranges
from purser.llm.sieve import KeyFrequencyFilter
from purser.llm.words import HASHED_BYTES, WHITESPACE_LOWER_TABLE, WordBatch
from purser.runtime import staged

WINDOWS_PER_TASK = 200_000
# A min-hash with this many windows is a hot key, so its windows are split across several tasks.
FREQUENT_WINDOWS = 1 << 15
TEXTS_PER_TASK = 1_000
COLLISIONS_AT_ONCE = 1 << 16
PAIR_BYTES_AT_ONCE = 4 << 20
BYTES_PER_WORD = 6

_PLACE = ["doc_id", "centre", "before", "after"]
_SPAN = ["doc_id", "start", "end"]
_SOURCE_SPAN = ["source_doc_id", "source_start", "source_end"]
_HUB_PLACE = [f"hub_{name}" for name in _PLACE]
_OWN = {"function": "<i2", "doc_id": "<i8"} | dict.fromkeys(_PLACE[1:], "<i4")
_WINDOWS = BundleCodec(key="<i8", frequent="?", **_OWN)
_FUNCTIONS = BundleCodec(doc_id="<i8", function="<i2")
_COLLISIONS = BundleCodec(
    **_OWN, **{hub_name: _OWN[name] for hub_name, name in zip(_HUB_PLACE, _PLACE)}
)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria for duplicate passages.

    A passage must have at least `min_words` words, and the similarity between its set of
    `width`-word shingles and that of its source must be at least `similarity`.

    A subsequence is verified if `required` of its `functions` min-hashes collide. An exact
    duplicate collides under all of them. With the defaults, a subsequence of similarity 0.8 has
    enough collisions with probability 0.98, and a longer passage gets many such chances.
    """

    min_words: int = 50
    width: int = 5
    similarity: float = 0.8
    functions: int = 6
    required: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.width <= self.min_words and 1 <= self.required <= self.functions
        ):
            raise ValueError(
                "need 1 <= width <= min_words and 1 <= required <= functions"
            )

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.width + 1

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of `texts` and each text's offsets into them."""
        slices = slice_by_weight(
            pc.binary_length(texts).fill_null(0).to_numpy(), HASHED_BYTES
        )
        word_batches = (
            WordBatch.of(texts[rows], WHITESPACE_LOWER_TABLE)
            for rows in [*slices] or [slice(0)]
        )
        hashes, offsets = zip(*(batch.shingles(self.width) for batch in word_batches))
        return np.concatenate(hashes), lengths_to_offsets(
            np.concatenate([*map(np.diff, offsets)])
        )


def repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id.

    The output has `doc_id`, `start` and `end`; `source_doc_id`, `source_start` and `source_end` for
    the earliest source found; and their `similarity`. Positions are 0-based word indices with an
    exclusive end. Words are split on ASCII whitespace, and ASCII case is ignored. Null, empty and
    short texts have no passages, and duplicates within one document are not reported. Rows with a
    null id are dropped, and rows with the same id never match each other. Other columns are ignored.

    If ids are unique, the passages cover every word of every exact duplicate of `min_words` or more.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    with Workspace(docs.sparkSession, "passages") as work:
        windows = work.stage(_find_shared_windows(texts, rule))
        passages = _find_hub_passages(windows, texts, rule, work)
        residual_ranges = find_residual_ranges(
            windows, passages, rule.min_words, rule.span, rule.functions
        )
        pairs = work.stage(
            find_residual_pairs(
                work.stage(residual_ranges), texts, rule.min_words, work
            )
        )
        passages = passages.union(work.stage(_verified(pairs, texts, rule, work)))
        passages = with_edited_repeats(
            passages, _FUNCTIONS.to_rows(windows), texts, rule, work
        )
        earliest_source = F.min(F.struct(*_SOURCE_SPAN, "similarity")).alias("source")
        return staged(
            passages.groupBy(*_SPAN).agg(earliest_source).select(*_SPAN, "source.*")
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in `passages`, and each word's trailing whitespace, from the `text` column.

    All rows are kept. Other columns and null texts are unchanged.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )

    def is_outside_spans(_: Column, position: Column) -> Column:
        return ~F.exists(
            "spans", lambda span: (span["start"] <= position) & (position < span["end"])
        )

    words = F.regexp_extract_all("row.text", F.lit(r"\s*+\S++\s*+"), 0)
    text = F.when(
        F.col("spans").isNotNull(), F.array_join(F.filter(words, is_outside_spans), "")
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return joined.select(row.alias("row")).select("row.*")


def _find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return compact windows with a non-unique min-hash, bundled by `_partition_by_frequency`."""
    max_count = FREQUENT_WINDOWS

    def extract_windows(chunk: pa.RecordBatch) -> np.ndarray:
        doc_ids = chunk["doc_id"].to_numpy()
        return compact_windows(
            *rule.shingles(chunk["text"]), doc_ids, rule.span, rule.functions
        )

    def pack_windows(windows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        records = {name: windows[name] for name in WINDOW.names} | {
            "frequent": counts == max_count
        }
        return _WINDOWS.pack(records, _partition_by_frequency(records)).to_batches()[0]

    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    n_tasks = estimate_task_count(
        texts.sparkSession, WINDOW, 2 * rule.functions * n_words // rule.span
    )
    frequency_filter = KeyFrequencyFilter(
        Exchange(WINDOW, itemgetter("key"), n_tasks), max_count
    )
    return frequency_filter.repeated(
        texts, extract_windows, pack_windows, _WINDOWS.schema
    )


def _partition_by_frequency(windows: Records) -> np.ndarray:
    """Assign windows with a frequent min-hash to bucket 1 and all others to bucket 0."""
    return windows["frequent"].astype(np.int32)


def _find_hub_passages(
    windows: DataFrame, texts: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Find verified passages between documents and their hubs, iterating until none lacks a source.

    The few texts left after the first pass are materialised so later passes do not scan the corpus.
    """
    pending_windows = _WINDOWS.to_rows(windows)
    results = []
    while not (results and _select_hubs(pending_windows).isEmpty()):
        if len(results) == 1:
            pending_ids = work.stage(pending_windows.select("doc_id").distinct())
            texts = work.stage(filter_by_keys(texts, pending_ids, "semi"))
        pairs = work.stage(_find_candidate_pairs(windows, rule, work))
        results.append(work.stage(_verified(pairs, texts, rule, work)))
        pending_windows = work.stage(
            _find_windows_without_source(pending_windows, results[-1], rule, work)
        )
        windows = work.stage(
            _WINDOWS.from_rows(pending_windows, _partition_by_frequency)
        )
    return reduce(DataFrame.union, results)


def _select_hubs(windows: DataFrame) -> DataFrame:
    """Return the `first` and `last` window of each min-hash that occurs in multiple documents."""
    location = F.struct(*_PLACE)
    hubs = windows.groupBy("key").agg(
        F.min(location).alias("first"),
        F.max(location).alias("last"),
        F.count("*").alias("uses"),
    )
    return hubs.where("first.doc_id < last.doc_id")


def _find_windows_without_source(
    windows: DataFrame, passages: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return the windows in passages that matched a later hub but no earlier one."""
    duplicate_spans = (
        passages.select(*_SPAN).distinct().toDF("repeat_id", "low", "high")
    )
    source_spans = (
        passages.where("hub = doc_id")
        .select(*_SOURCE_SPAN)
        .toDF("owner", "start", "end")
    )
    is_contained = F.expr("owner = repeat_id AND low <= start AND end <= high")
    spans = work.stage(
        source_spans.join(duplicate_spans, is_contained, "anti").distinct()
    )
    is_in_span = F.expr(
        f"doc_id = owner AND centre BETWEEN start AND end - {rule.width}"
    )
    doc_ids = spans.select(F.col("owner").alias("doc_id"))
    return filter_by_keys(windows, doc_ids, "semi").join(spans, is_in_span, "semi")


def _find_collisions(windows: DataFrame, buckets: int, work: Workspace) -> DataFrame:
    """Pair each window with the hubs of its min-hash, as `_COLLISIONS` bucketed by document."""

    def pair_bucket(bundles: pa.Table) -> pa.Table:
        paired = _pair_with_hubs(_WINDOWS.unpack(bundles))
        return _COLLISIONS.pack(paired, assign_buckets(paired["doc_id"], buckets))

    rare = _WINDOWS.from_bundles(
        windows.where("bucket = 0"), hash_partitioner("key", buckets)
    )
    collisions = group_by_bucket(rare, buckets).applyInArrow(
        pair_bucket, _COLLISIONS.schema
    )
    frequent = windows.where("bucket = 1")
    if not count_records(frequent):
        return collisions
    frequent = work.stage(_WINDOWS.to_rows(frequent))
    paired = (
        salted_join(
            frequent,
            work.stage(_select_hubs(frequent)),
            "key",
            "doc_id",
            WINDOWS_PER_TASK,
        )
        .where("first.doc_id < doc_id")
        .withColumn("hub", F.explode(F.array("first", "last")))
        .withColumns(
            {hub_name: F.col("hub")[name] for hub_name, name in zip(_HUB_PLACE, _PLACE)}
        )
        .where("doc_id != hub_doc_id")
    )
    return collisions.union(
        _COLLISIONS.from_rows(paired, hash_partitioner("doc_id", buckets))
    )


def _pair_with_hubs(windows: Records) -> Records:
    """Build `_COLLISIONS` records from `windows`, which must hold all windows of each min-hash."""
    windows = take_records(windows, stable_argsort(windows["key"].view(np.uint64)))
    doc_ids = windows["doc_id"]
    group = offsets_to_row_indices(run_offsets(windows["key"]))

    def find_hub_rows(reducer: np.ufunc) -> np.ndarray:
        rows = np.arange(len(doc_ids))
        for name in _PLACE:
            values = windows[name][rows]
            rows = rows[
                values
                == reducer.reduceat(values, run_offsets(group[rows])[:-1])[group[rows]]
            ]
        return rows[run_offsets(group[rows])[:-1]][group]

    first = find_hub_rows(np.minimum)
    last = find_hub_rows(np.maximum)
    later_rows = np.flatnonzero(doc_ids[first] < doc_ids)
    middle_rows = later_rows[doc_ids[later_rows] < doc_ids[last[later_rows]]]
    hub_rows = np.append(first[later_rows], last[middle_rows])
    doc_windows = take_records(windows, np.append(later_rows, middle_rows))
    return doc_windows | {
        hub_name: windows[name][hub_rows] for hub_name, name in zip(_HUB_PLACE, _PLACE)
    }


def _find_candidate_pairs(
    windows: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return the pairs that pass the interval join, with the centres of their colliding windows."""

    def join_intervals(bundles: pa.Table) -> pa.Table:
        return _collisions_to_candidates(_COLLISIONS.unpack(bundles), rule)

    buckets = choose_bucket_count(windows, 2 * count_records(windows))
    grouped = group_by_bucket(_find_collisions(windows, buckets, work), buckets)
    return grouped.applyInArrow(
        join_intervals, "doc_id long, hub long, anchors array<int>"
    )


def _collisions_to_candidates(collisions: Records, rule: PassageRule) -> pa.Table:
    """Build candidate pairs from `collisions`, which must hold all collisions of each document.

    Each pair's anchors are sorted by hash function, then by position.
    """

    def get_window_bounds(columns: list[str]) -> list[np.ndarray]:
        centre, before, after = (
            collisions[name].astype(np.int64) for name in columns[1:]
        )
        return [centre - before, centre, centre + after]

    doc_ids, doc = np.unique(collisions["doc_id"], return_inverse=True)
    hub_ids, hub = np.unique(collisions["hub_doc_id"], return_inverse=True)
    pair_keys, pair, counts = np.unique(
        doc << 32 | hub, return_inverse=True, return_counts=True
    )
    counts[counts < rule.required] = 0
    eligible_rows = np.flatnonzero(counts[pair])
    collisions = take_records(collisions, eligible_rows)
    fields = np.stack(
        [
            pair[eligible_rows],
            collisions["function"],
            *get_window_bounds(_PLACE),
            *get_window_bounds(_HUB_PLACE),
        ]
    )
    fields = fields.take(np.lexsort((fields[::2] << 32 | fields[1::2])[::-1]), axis=1)
    offsets = lengths_to_offsets(counts)
    is_anchor = np.zeros(len(eligible_rows), bool)
    for batch in slice_by_weight(counts, COLLISIONS_AT_ONCE):
        rows = slice(offsets[batch.start], offsets[batch.stop])
        (pair, function), doc_bounds, hub = np.split(fields[:, rows], [2, 5])
        is_anchor[rows] = (
            count_colliding_functions(pair, function, doc_bounds, hub, rule.span)
            >= rule.required
        )
    pair, doc_centres, hub_centres = fields[[0, 3, 6]][:, is_anchor]
    pair_offsets = run_offsets(pair)
    anchors = to_lists(
        np.stack([doc_centres, hub_centres], axis=1).astype(np.int32).ravel(),
        2 * pair_offsets,
    )
    doc, hub = np.divmod(pair_keys[pair[pair_offsets[:-1]]], 1 << 32)
    return pa.table({"doc_id": doc_ids[doc], "hub": hub_ids[hub], "anchors": anchors})


def _verified(
    pairs: DataFrame, texts: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Verify candidate pairs and return their passages, with the larger document id first.

    `equal_runs` holds the start and end, in that document's shingles, of each exact match that
    meets the minimum length.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = sum(
                pc.binary_length(batch[name]).to_numpy()
                for name in ("text", "hub_text")
            )
            for rows in slice_by_weight(pair_bytes, PAIR_BYTES_AT_ONCE):
                yield from _align_pairs(batch[rows], rule).combine_chunks().to_batches()

    paired_ids = pairs.select(
        F.explode(F.array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    texts = filter_by_keys(texts, work.stage(paired_ids), "semi")
    hubs = pairs.groupBy(F.col("hub").alias("doc_id")).agg(F.count("*").alias("uses"))
    hubs = hubs.join(texts, "doc_id").toDF("hub", "uses", "hub_text")
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"), hubs, "hub", "doc_id", TEXTS_PER_TASK
    )
    return text_pairs.mapInArrow(verify_batches, from_arrow_schema(PASSAGE_SCHEMA))


def _align_pairs(chunk: pa.RecordBatch, rule: PassageRule) -> pa.Table:
    """Verify a chunk of pairs, hashing the text of each document once."""
    texts = pa.concat_arrays([chunk["text"], chunk["hub_text"]])
    doc_ids = np.append(chunk["doc_id"], chunk["hub"])
    dedup_keys = np.stack([doc_ids, texts.dictionary_encode().indices])
    _, unique_rows, pairs = np.unique(
        dedup_keys, return_index=True, return_inverse=True, axis=1
    )
    aligner = Aligner(
        doc_ids[unique_rows], *rule.shingles(texts.take(unique_rows)), rule
    )
    anchors, offsets = from_lists(chunk["anchors"])
    batches = aligner.passages(
        pairs.reshape(2, -1),
        offsets_to_row_indices(offsets // 2),
        anchors.reshape(-1, 2).T,
    )
    return pa.Table.from_batches(batches, PASSAGE_SCHEMA)
