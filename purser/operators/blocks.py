"""Aggregations that need matrix arithmetic: NumPy within each task, Spark across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_PACKED_COLUMN = "_arrow_batch"

PartitionSummariser = Callable[[Iterator[np.ndarray]], np.ndarray]


class CombinedSummary(NamedTuple):
    """Element-wise sums and maxima of the per-partition summaries."""

    sums: np.ndarray
    maxima: np.ndarray


def packed(df: DataFrame) -> DataFrame:
    """Serialise each Arrow batch of `df` into a single binary value.

    Converting rows to Arrow costs several times more than the arithmetic on them, so a table that
    `combine_partitions` reads repeatedly is best cached in this form.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(pack_batches, f"{_PACKED_COLUMN} binary")


def combine_partitions(
    df: DataFrame, summarise: PartitionSummariser, shape: tuple[int, ...]
) -> CombinedSummary:
    """Reduce each partition to an array of `shape` and combine the arrays in a shuffle.

    `df` must have numeric columns, optionally serialised with `packed`. `summarise` receives a
    partition as an iterator of float matrices with NaN for null. The driver collects one row per
    array element, regardless of the number of partitions.
    """
    entries = _entries(df, summarise, lambda summary: np.arange(summary.size))
    combined = CombinedSummary(np.zeros(shape), np.zeros(shape))
    for index, total, maximum in entries.agg(F.sum("value"), F.max("value")).collect():
        combined.sums.flat[index], combined.maxima.flat[index] = total, maximum
    return combined


def sum_partitions(
    df: DataFrame, summarise: PartitionSummariser, shape: tuple[int, ...]
) -> np.ndarray:
    """Compute only the sums of `combine_partitions`, dropping zeros before the shuffle."""
    sums = np.zeros(shape)
    for index, total in _entries(df, summarise, np.flatnonzero).sum("value").collect():
        sums.flat[index] = total
    return sums


def _entries(
    df: DataFrame,
    summarise: PartitionSummariser,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> GroupedData:
    is_packed = df.columns == [_PACKED_COLUMN]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarise(
            map(_batch_to_matrix, _unpack_batches(batches) if is_packed else batches)
        ).ravel()
        indices = select_indices(summary)
        yield pa.record_batch({"entry": indices, "value": summary[indices]})

    return df.mapInArrow(summarise_partition, "entry bigint, value double").groupBy(
        "entry"
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch[_PACKED_COLUMN]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    matrix = np.empty((batch.num_rows, batch.num_columns), order="F")
    for index, values in enumerate(batch.columns):
        matrix[:, index] = values.to_numpy(zero_copy_only=False)
    return matrix
