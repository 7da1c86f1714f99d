"""Pack many small records from one bucket into a single row to reduce Spark's per-row overhead.

Records are stored as a dict of equal-length arrays. A bundle is a row with a `bucket` grouping
key, a record count in `size`, and one binary column per field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.arrays import from_binary, mix64, run_offsets, to_binary

RECORDS_PER_BUNDLE = 1 << 11
RECORDS_PER_BUCKET = 1 << 18
BUCKETS_PER_TASK = 3

Records = dict[str, np.ndarray]
Partitioner = Callable[[Records], np.ndarray]


class BundleCodec:
    """Packs and unpacks bundles of records with the given field names and NumPy dtypes."""

    def __init__(self, **fields: str) -> None:
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["bucket int, size int", *(f"`{name}` binary" for name in fields)]
        )

    def pack(self, records: Records, bucket_ids: np.ndarray) -> pa.Table:
        """Pack records into bundles, preserving order within each bucket. Runs inside a task."""
        downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        offsets = run_offsets(
            downcast_ids[order], np.arange(len(order)) // RECORDS_PER_BUNDLE
        )
        columns = {"bucket": bucket_ids[order[offsets[:-1]]], "size": np.diff(offsets)}
        columns = {name: values.astype(np.int32) for name, values in columns.items()}
        for name, dtype in self._fields.items():
            values = records[name].take(order).astype(dtype, copy=False)
            columns[name] = to_binary(values, offsets * dtype.itemsize).cast(
                pa.binary()
            )
        return pa.table(columns)

    def unpack(self, bundles: pa.Table) -> Records:
        """Unpack bundles into records. Runs inside a task."""
        return {
            name: from_binary(bundles[name].combine_chunks())[0].view(dtype)
            for name, dtype in self._fields.items()
        }

    def from_rows(self, df: DataFrame, partitioner: Partitioner) -> DataFrame:
        """Pack a DataFrame with one record per row into bundles, bucketed by `partitioner`."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches((batch, len(batch)) for batch in batches):
                records = {name: table[name].to_numpy() for name in self._fields}
                yield from self.pack(records, partitioner(records)).to_batches()

        return df.select(*self._fields).mapInArrow(pack_batches, self.schema)

    def from_bundles(self, bundles: DataFrame, partitioner: Partitioner) -> DataFrame:
        """Repack the records of existing bundles into the buckets assigned by `partitioner`."""

        def repack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_bundles(batches):
                records = self.unpack(table)
                yield from self.pack(records, partitioner(records)).to_batches()

        return bundles.select("size", *self._fields).mapInArrow(
            repack_batches, self.schema
        )

    def to_rows(self, bundles: DataFrame) -> DataFrame:
        """Unpack bundles into a DataFrame with one row per record."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_bundles(batches):
                yield pa.record_batch(self.unpack(table))

        arrow_types = {
            name: pa.from_numpy_dtype(dtype) for name, dtype in self._fields.items()
        }
        schema = from_arrow_schema(pa.schema(arrow_types))
        return bundles.select("size", *arrow_types).mapInArrow(unpack_batches, schema)


def choose_bucket_count(df: DataFrame, num_records: int) -> int:
    """Choose enough buckets for each to fit in task memory, and one per core unless too small."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, num_records // RECORDS_PER_BUNDLE),
        num_records // RECORDS_PER_BUCKET,
    )


def assign_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each 64-bit key or id to a bucket."""
    return (mix64(values.view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    ) * num_buckets >> 32


def hash_partitioner(field: str, num_buckets: int) -> Partitioner:
    """Return a partitioner that assigns records with the same `field` value to the same bucket."""
    return lambda records: assign_buckets(records[field], num_buckets)


def group_by_bucket(bundles: DataFrame, num_buckets: int) -> GroupedData:
    """Group bundles by bucket, distributing the buckets evenly across partitions."""
    num_cores = bundles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_buckets, num_cores), num_buckets // BUCKETS_PER_TASK)
    return bundles.repartitionById(num_partitions, "bucket").groupBy("bucket")


def count_records(bundles: DataFrame) -> int:
    """Return the total number of records in materialised bundles."""
    return bundles.agg(F.sum("size")).first()[0] or 0


def take_records(records: Records, indices: np.ndarray | slice) -> Records:
    """Select records by index array, boolean mask or slice."""
    return {name: values[indices] for name, values in records.items()}


def _rebatch_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of bundles into tables of about `RECORDS_PER_BUCKET` records."""
    step = RECORDS_PER_BUCKET // RECORDS_PER_BUNDLE
    chunks = (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )
    return _coalesce_batches(
        (chunk, chunk["size"].to_numpy().sum()) for chunk in chunks
    )


def _coalesce_batches(
    sized_batches: Iterable[tuple[pa.RecordBatch, int]],
) -> Iterator[pa.Table]:
    """Coalesce (batch, record count) pairs into tables of about `RECORDS_PER_BUCKET` records."""
    buffer, num_records = [], 0
    for batch, size in sized_batches:
        buffer.append(batch)
        num_records += size
        if num_records >= RECORDS_PER_BUCKET:
            yield pa.Table.from_batches(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield pa.Table.from_batches(buffer)
    pa.default_memory_pool().release_unused()
