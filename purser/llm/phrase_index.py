"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is a Parquet table with one row per segment: a few megabytes of whole documents, with a
sorted term dictionary and each term's ascending word positions. Postings are partitioned by
document rather than by term, so frequent words cause no skew and postings are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; terms are
their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    stable_argsort,
    to_binary,
    to_lists,
)
from purser.llm.frames import (
    ROW_OVERHEAD,
    iter_chunks,
    select_id_and_text,
    sanitize_utf8,
)
from purser.llm.words import HASHED_BYTES, PUNCTUATION_LOWER_TABLE, WordBatch
from purser.runtime import make_scratch_path

SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 4 << 20
CANDIDATES_PER_BATCH = 1 << 18

SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary"
MATCH_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"

# Each row is several megabytes, so the writer must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index that is built once and can be searched for any number of benchmarks."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
    ) -> PhraseIndex:
        """Index all documents with a non-null id and write the result to a new directory, `path`."""
        segments = select_id_and_text(docs, id_col, text_col).mapInArrow(
            _build_index_segments, SEGMENT_SCHEMA
        )
        segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load the index that `build` wrote to `path`."""
        return cls(spark.read.schema(SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the `doc_id` and `n_words` of every indexed row."""
        doc_lengths = F.inline(F.arrays_zip("doc_ids", "n_words"))
        return self.segments.select(doc_lengths).toDF("doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        id_col: str = "item_id",
        text_col: str = "text",
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of any `window` consecutive words of each item.

        An item shorter than `window` is treated as one window, and items without words match
        nothing. A proximity match has the window's words in order with at most `slop` other words
        between them, and contains no shorter match. Overlapping or adjacent matches of one item are
        merged, with `exact` and proximity matches kept separate. `start` and `end` are 0-based word
        positions in the document, with `end` exclusive. Items are broadcast in blocks of about
        `block_bytes`, based on their measured size, and the index is scanned once per block.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop not negative")
        spark = items.sparkSession
        items = items.select(
            sanitize_utf8(id_col).alias("item_id"),
            sanitize_utf8(text_col).alias("text"),
        ).distinct()
        row_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_OVERHEAD
        n_blocks = (items.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
        path = make_scratch_path(spark, "matches")
        for block in range(n_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            )
            self._write_matches(
                _PhraseBlock.of(block_items.toArrow(), window), slop, path
            )
        return spark.read.schema(MATCH_SCHEMA).parquet(path)

    def _write_matches(self, phrases: _PhraseBlock, slop: int, path: str) -> None:
        broadcast_phrases = self.segments.sparkSession.sparkContext.broadcast(phrases)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield _Segment(batch, row, broadcast_phrases.value).matches(slop)

        self.segments.mapInArrow(search_segments, MATCH_SCHEMA).write.mode(
            "append"
        ).parquet(path)
        broadcast_phrases.destroy()


def _build_index_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one index segment row per chunk of documents."""
    for chunk in iter_chunks(batches, budget=SEGMENT_BYTES):
        hashed_chunks = map(
            _hash_chunk_words, iter_chunks([chunk], budget=HASHED_BYTES)
        )
        hashes, n_words = map(np.concatenate, zip(*hashed_chunks))
        order = stable_argsort(hashes)
        term_offsets = run_offsets(hashes[order])
        positions = order.astype("<u4")
        doc_columns = chunk["doc_id"], n_words
        postings = (
            hashes[order[term_offsets[:-1]]],
            np.diff(term_offsets).astype("<u4"),
            positions,
        )
        yield pa.record_batch(
            [to_lists(values, np.array([0, len(chunk)])) for values in doc_columns]
            + [
                to_binary(values, np.array([0, values.nbytes])).cast(pa.binary())
                for values in postings
            ],
            names=["doc_ids", "n_words", "terms", "counts", "positions"],
        )


def _hash_chunk_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order and the word count of each document."""
    words = WordBatch.of(chunk["text"], PUNCTUATION_LOWER_TABLE)
    return words.hashes(), np.diff(words.offsets)


@dataclass(frozen=True)
class _PhraseBlock:
    """The sliding windows of a block of items; window i is `lengths[i]` words from `starts[i]`."""

    item_ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _PhraseBlock:
        words = WordBatch.of(items["text"].combine_chunks(), PUNCTUATION_LOWER_TABLE)
        terms, term_ids = np.unique(words.hashes(), return_inverse=True)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        item_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
        starts = concat_ranges(words.offsets[:-1], n_windows)
        lengths = np.minimum(n_words, window)[item_indices]
        return cls(
            items["item_id"].combine_chunks(),
            terms,
            term_ids,
            starts,
            lengths,
            item_indices,
        )


class _Segment:
    """The posting lists of one index segment, filtered to the terms in a block of phrases."""

    def __init__(self, batch: pa.RecordBatch, row: int, phrases: _PhraseBlock) -> None:
        self.phrases = phrases
        self.doc_ids = batch["doc_ids"][row].values.to_numpy()
        self.doc_starts = lengths_to_offsets(batch["n_words"][row].values.to_numpy())
        terms = np.frombuffer(batch["terms"][row].as_buffer(), "<u8")
        term_offsets = lengths_to_offsets(
            np.frombuffer(batch["counts"][row].as_buffer(), "<u4")
        )
        positions = np.frombuffer(batch["positions"][row].as_buffer(), "<u4")
        starts = term_offsets[np.searchsorted(terms, phrases.terms, "left")]
        self.counts = (
            term_offsets[np.searchsorted(terms, phrases.terms, "right")] - starts
        )
        # One sorted array of term << 32 | position, with sentinels to keep every search in bounds.
        packed = (
            offsets_to_row_indices(lengths_to_offsets(self.counts)) << 32
            | positions[concat_ranges(starts, self.counts)]
        )
        self.postings = np.concatenate([[-(1 << 62)], packed, [1 << 62]])

    def matches(self, slop: int) -> pa.RecordBatch:
        """Return the merged matches of all phrases in this segment."""
        span_batches = [np.empty((5, 0), np.int64)]
        for phrase, start, last in self._occurrences(slop):
            doc = np.searchsorted(self.doc_starts, start, "right") - 1
            is_exact = last - start + 1 == self.phrases.lengths[phrase]
            spans = np.stack(
                [self.phrases.items[phrase], is_exact, doc, start, last + 1]
            )
            span_batches.append(_merge_spans(spans[:, last < self.doc_starts[doc + 1]]))
        item, is_exact, doc, start, end = _merge_spans(
            np.concatenate(span_batches, axis=1)
        )
        return pa.record_batch(
            {
                "doc_id": self.doc_ids[doc],
                "item_id": self.phrases.item_ids.take(item),
                "start": start - self.doc_starts[doc],
                "end": end - self.doc_starts[doc],
                "exact": is_exact.astype(bool),
            }
        )

    def _occurrences(
        self, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (phrase index, first position, last position).

        Phrases with a term that is missing from this segment are skipped.
        """
        phrases = self.phrases
        missing_counts = lengths_to_offsets(self.counts[phrases.words] == 0)
        has_all_terms = (
            missing_counts[phrases.starts + phrases.lengths]
            == missing_counts[phrases.starts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            min_counts = np.full(len(candidates), len(self.postings))
            for offset in range(length):
                term = phrases.words[phrases.starts[candidates] + offset]
                min_counts = np.minimum(min_counts, self.counts[term])
            for batch in slice_by_weight(min_counts + length, CANDIDATES_PER_BATCH):
                terms = phrases.words[
                    phrases.starts[candidates[batch], None] + np.arange(length)
                ]
                row, start, last = self._intersect(terms, slop)
                yield candidates[batch][row], start, last

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Align each phrase's posting lists by term offset and intersect them, rarest term first."""
        length = terms.shape[1]
        offsets_by_count = np.argsort(self.counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), offsets_by_count[:, 0]]
        row = offsets_to_row_indices(lengths_to_offsets(self.counts[rarest]))
        posting_indices = concat_ranges(
            lengths_to_offsets(self.counts)[rarest] + 1, self.counts[rarest]
        )
        start = (self.postings[posting_indices] & 0xFFFFFFFF) - offsets_by_count[row, 0]
        for rank in range(1, length):
            offset = offsets_by_count[row, rank]
            within_slop = (
                self._next(terms[row, offset], start + offset - slop)
                <= start + offset + slop
            )
            row, start = row[within_slop], start[within_slop]
        return (
            self._tightest(terms, row, start, slop)
            if slop
            else (row, start, start + length - 1)
        )

    def _tightest(
        self, terms: np.ndarray, row: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Find minimal matches: scan forward from each start within `slop`, then back from the end."""
        length = terms.shape[1]
        last = (start[:, None] - np.arange(slop + 1)).ravel() - 1
        row = np.repeat(row, slop + 1)
        for offset in range(length):
            last = self._next(terms[row, offset], last + 1)
            row = row[last < 1 << 32]
            last = last[last < 1 << 32]
        first = last + 1
        for offset in reversed(range(length)):
            base = terms[row, offset] << 32
            first = (
                self.postings[np.searchsorted(self.postings, base + first) - 1] - base
            )
        within_slop = last - first < length + slop
        return row[within_slop], first[within_slop], last[within_slop]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or at least 2**32 if none."""
        base = term << 32
        return (
            self.postings[
                np.searchsorted(self.postings, base + np.maximum(position, 0))
            ]
            - base
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per key. The rows of `spans` are the keys, start and end."""
    if spans.shape[1] == 0:
        return spans
    spans = spans[:, np.lexsort(spans[-2::-1])]
    group_shift = offsets_to_row_indices(run_offsets(*spans[:-2])) << 33
    running_max_end = np.maximum.accumulate(spans[-1] + group_shift)
    run_starts = np.flatnonzero(
        np.append(True, (spans[-2] + group_shift)[1:] > running_max_end[:-1])
    )
    return np.vstack(
        [spans[:-1, run_starts], np.maximum.reduceat(spans[-1], run_starts)]
    )
