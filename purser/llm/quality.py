"""Score document quality with ordinal regression over hashed words, stems and word shapes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.llm.arrays import (
    from_lists,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from purser.llm.frames import (
    Workspace,
    iter_chunks,
    select_id_and_text,
    filter_by_keys,
    sanitize_utf8,
    with_computed_columns,
)
from purser.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from purser.llm.words import WHITESPACE_CASED_TABLE, PUNCTUATION_LOWER_TABLE, WordBatch
from purser.runtime import create_small_df

BUCKET_BITS = 20
STEM_BYTES = 4
# Minimum log-likelihood ratio between some grade and the top grade for a bucket to get a weight.
MIN_EVIDENCE = 6.0
MODEL_SCHEMA = "grades array<long>, thresholds array<double>, buckets array<long>, weights array<double>"

_CELL_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])
_CHAR_SHAPE_TABLE = np.frombuffer(
    b"".join(
        (
            b"A"
            if byte.isupper()
            else b"0" if byte.isdigit() else b"a" if byte.islower() else byte
        )
        for byte in (bytes([value]) for value in range(128))
    ).ljust(256, b"a"),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with one shared weight per hash bucket and thresholds between grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade_col: str = "grade",
        max_rows: int = 20_000,
        max_bytes: int = 32 << 20,
        penalty: float = 0.03,
    ) -> QualityModel:
        """Train on the documents that have an integer grade in `ratings`; higher is better.

        Uses a deterministic hash-based sample of at most `max_rows` rated documents and `max_bytes`
        of untruncated text. Null ids and grades are ignored, a document with multiple ratings gets
        the lowest, and duplicate texts count once. If the sample has a single grade, the model
        always predicts it; if the sample is empty, the model has no grades.
        """
        with Workspace(docs.sparkSession, "quality") as workspace:
            sample = _sample_rated_texts(
                docs, ratings, grade_col, max_rows, max_bytes, workspace
            )
            grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
            grades = np.array(list(grade_counts), np.int64)
            weights = np.zeros(1 << BUCKET_BITS)
            if len(grades) < 2:
                return cls(grades, np.empty(0), weights)
            schema = "grade long, place long, buckets array<int>, values array<float>"
            features = workspace.stage(sample.mapInArrow(_extract_feature_rows, schema))
            buckets, scales = _select_relevant_buckets(features, grade_counts)
            labels, matrix = _build_training_data(features, buckets, scales)
        levels = np.searchsorted(grades, labels)
        coefficients, thresholds = fit_cumulative_link(
            matrix, len(buckets), levels, penalty
        )
        weights[buckets] = coefficients * scales
        return cls(grades, thresholds, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        buckets = np.flatnonzero(self.weights)
        row = [
            arr.tolist()
            for arr in (self.grades, self.thresholds, buckets, self.weights[buckets])
        ]
        create_small_df(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        weights = np.zeros(1 << BUCKET_BITS)
        weights[row.buckets] = row.weights
        return cls(np.array(row.grades, np.int64), np.array(row.thresholds), weights)

    def score(
        self, docs: DataFrame, min_grade: int, text_col: str = "text"
    ) -> DataFrame:
        """Add `expected_grade` and `tail_probability`, which is P(grade >= `min_grade`).

        Scores the full text without a shuffle. Null or blank text gets the lowest grade with
        probability 1, and a model with no grades returns nulls. All rows are preserved, including
        duplicates, as are all columns except those overwritten by the new ones.
        """
        return self._scored(docs, sanitize_utf8(text_col), min_grade)

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter out rows with blank text or a tail probability below `min_probability`."""
        rows = docs.filter(F.col("text").rlike(r"\S")).select(
            F.struct("*").alias("row")
        )
        scored = self._scored(rows, F.make_valid_utf8("row.text"), min_grade)
        is_rejected = F.col("tail_probability") < min_probability
        return scored.filter(~is_rejected.eqNullSafe(True)).select("row.*")

    def predict(self, texts: pa.Array, min_grade: int) -> list[pa.Array]:
        """Return the expected grades and tail probabilities for a batch of texts."""
        if not len(self.grades):
            return [pa.nulls(len(texts), pa.float64())] * 2
        features, word_counts = extract_hashed_features(texts, self.weights != 0)
        tail_probs = tail_probabilities(features.times(self.weights), self.thresholds)
        tail_probs[word_counts == 0] = 0
        padded_probs = np.column_stack(
            [np.ones(len(texts)), tail_probs, np.zeros(len(texts))]
        )
        expected = self.grades[0] + tail_probs @ np.diff(self.grades)
        return [
            pa.array(expected),
            pa.array(padded_probs[:, np.searchsorted(self.grades, min_grade)]),
        ]

    def _scored(self, docs: DataFrame, text: Column, min_grade: int) -> DataFrame:
        buckets = np.flatnonzero(self.weights)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (buckets, self.weights[buckets])
        )
        grades, thresholds = self.grades, self.thresholds

        def make_predictor():
            weights = np.zeros(1 << BUCKET_BITS)
            np.put(weights, *broadcast_weights.value)
            return lambda texts: QualityModel(grades, thresholds, weights).predict(
                texts, min_grade
            )

        schema = "expected_grade double, tail_probability double"
        return with_computed_columns(docs, text, make_predictor, schema)


def extract_hashed_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse matrix of sqrt(bucket count / word count) and each text's word count.

    If `bucket_mask` is given, only the buckets it selects are included. A word's shape encodes the
    character classes of its first two and last characters, and whether it repeats the previous word.
    """
    words = WordBatch.of(texts, PUNCTUATION_LOWER_TABLE)
    cased = WordBatch.of(texts, WHITESPACE_CASED_TABLE)
    cased_hashes = cased.hashes()
    word_rows = offsets_to_row_indices(words.offsets)
    cased_rows = offsets_to_row_indices(cased.offsets)
    shapes = np.zeros(len(cased_hashes), np.uint64)
    shapes[1:] = (cased_hashes[1:] == cased_hashes[:-1]) & (
        cased_rows[1:] == cased_rows[:-1]
    )
    for positions in cased.starts, cased.starts + 1, cased.starts + cased.lengths - 1:
        shapes = shapes << np.uint64(8) | _CHAR_SHAPE_TABLE[cased.data[positions]]
    keys = []
    for rows, hashes in (
        (word_rows, words.hashes()),
        (word_rows, ~words.hashes(STEM_BYTES)),
        (cased_rows, mix64(shapes)),
    ):
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        keys.append(
            (rows << BUCKET_BITS | buckets)[
                ... if bucket_mask is None else bucket_mask[buckets]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    word_counts = np.diff(cased.offsets)
    rows, buckets = np.divmod(keys[runs[:-1]], 1 << BUCKET_BITS)
    return (
        SparseRows(
            len(texts), rows, buckets, np.sqrt(np.diff(runs) / word_counts[rows])
        ),
        word_counts,
    )


def _sample_rated_texts(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str,
    max_rows: int,
    max_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Sample distinct texts with `grade` and hash key `place`, within the row and byte limits."""
    texts = select_id_and_text(docs, "doc_id", "text")
    rated = ratings.groupBy("doc_id").agg(
        F.min(column(grade_col).try_cast("long")).alias("grade")
    )
    rated = rated.dropna().join(texts.select("doc_id"), "doc_id", "semi")
    rated = workspace.stage(rated.orderBy(F.xxhash64("doc_id")).limit(max_rows))
    sample = filter_by_keys(texts, rated.select("doc_id"), "semi").join(rated, "doc_id")
    sample = sample.groupBy("text").agg(F.min("grade").alias("grade"))
    sample = workspace.stage(
        sample.withColumns(
            {"place": F.xxhash64("text"), "bytes": F.octet_length("text")}
        )
    )
    running_totals = sample.filter(F.col("bytes") <= max_bytes).select(
        "place", F.sum("bytes").over(Window.orderBy("place")).alias("total")
    )
    selected_keys = workspace.stage(
        running_totals.filter(F.col("total") <= max_bytes).select("place")
    )
    return filter_by_keys(sample, selected_keys, "semi")


def _extract_feature_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features, _ = extract_hashed_features(chunk["text"])
        offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "grade": chunk["grade"],
                "place": chunk["place"],
                "buckets": to_lists(features.columns.astype(np.int32), offsets),
                "values": to_lists(features.values.astype(np.float32), offsets),
            }
        )


def _select_relevant_buckets(
    features: DataFrame, grade_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that separate a lower grade from the top grade, and their scales.

    A bucket's scale is the largest absolute log ratio of its document frequencies in a lower grade
    and the top grade. Grade pairs with a log-likelihood ratio below `MIN_EVIDENCE` are ignored,
    which prevents overfitting to rare words.
    """
    exploded = features.select("grade", F.explode("buckets").alias("bucket"))
    doc_counts = {grade: F.count_if(F.col("grade") == grade) for grade in grade_counts}

    def compute_relevance(pair: tuple[int, int]) -> Column:
        # Scale each grade's count to the combined number of documents in both grades.
        scaled = {
            g: doc_counts[g] * (sum(map(grade_counts.get, pair)) / grade_counts[g])
            for g in pair
        }
        pooled = F.greatest(doc_counts[pair[0]] + doc_counts[pair[1]], F.lit(1))
        llr = sum(
            doc_counts[g] * F.log(F.greatest(scaled[g], F.lit(1)) / pooled)
            for g in pair
        )
        log_ratio = F.abs(F.log((scaled[pair[0]] + 4) / (scaled[pair[1]] + 4)))
        return F.when(llr >= MIN_EVIDENCE, log_ratio)

    *lower_grades, top_grade = grade_counts
    scale = F.greatest(
        F.lit(0.0), *(compute_relevance((grade, top_grade)) for grade in lower_grades)
    ).alias("scale")
    selected = (
        exploded.groupBy("bucket")
        .agg(scale)
        .filter("scale > 0")
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["scale"].to_numpy()


def _build_training_data(
    features: DataFrame, buckets: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, SparseRows]:
    """Collect the sample's grades and its sparse feature matrix, restricted to `buckets`.

    Values are multiplied by `scales` so that more relevant buckets are regularized less.
    """

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "buckets"):
            (doc_buckets, offsets), (values, _) = map(
                from_lists, (chunk["buckets"], chunk["values"])
            )
            selected = np.flatnonzero(np.isin(doc_buckets, buckets))
            cells = np.empty(len(selected), _CELL_DTYPE)
            cells["column"] = np.searchsorted(buckets, doc_buckets[selected])
            cells["value"] = values[selected] * scales[cells["column"]]
            packed = to_binary(
                cells, np.searchsorted(selected, offsets) * _CELL_DTYPE.itemsize
            )
            yield chunk.select(["place", "grade"]).append_column(
                "cells", packed.cast(pa.binary())
            )

    packed_df = features.mapInArrow(
        pack_features, "place long, grade long, cells binary"
    )
    grades, sizes, packed = [], [], bytearray()
    for row in sorted(packed_df.collect()):
        grades.append(row.grade)
        sizes.append(len(row.cells) // _CELL_DTYPE.itemsize)
        packed += row.cells
    cells = np.frombuffer(packed, _CELL_DTYPE)
    rows = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
    return np.array(grades), SparseRows(
        len(sizes), rows, cells["column"], cells["value"]
    )
