"""Shuffle fixed-size records as compressed blocks, which is far cheaper than one row per record."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from purser.llm.arrays import run_offsets

BLOCK_SCHEMA = "task int, scattered boolean, block binary"
BATCH_BYTES = 16 << 20
SCATTERED_RECORDS = 1 << 14
FAN_OUT = 1024
# A full batch can be split into this many blocks before an extra shuffle hop becomes cheaper.
FULL_BATCH_FAN_OUT = 4096


def estimate_task_count(
    spark: SparkSession, dtype: np.dtype, expected_records: int
) -> int:
    """Estimate the task count at which each task receives just under one batch of records."""
    num_batches = expected_records * dtype.itemsize // BATCH_BYTES
    return max(spark.sparkContext.defaultParallelism, num_batches * 5 // 4)


def rebatch_records(
    arrays: Iterable[np.ndarray], batch_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate record arrays into batches of about `batch_bytes`."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= batch_bytes:
            batch = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class Exchange:
    """Partitions records of dtype `layout` across `tasks` tasks by the 64-bit hash `address`.

    A batch is never split into more than `fan_out` blocks, so blocks stay large regardless of the
    task count. With more tasks than that, records are shuffled in multiple hops: first to a range
    of tasks, then within that range.
    """

    layout: np.dtype
    address: Callable[[np.ndarray], np.ndarray]
    tasks: int
    fan_out: int = FAN_OUT

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition and encode records as `BLOCK_SCHEMA` rows. Call from inside a Spark task."""
        return self._forward(records, self._strides()[0])

    def scatter(self, records: np.ndarray) -> pa.RecordBatch:
        """Like `send`, but distribute records round-robin in blocks flagged as `scattered`."""
        block_indices = np.arange(len(records)) // SCATTERED_RECORDS
        start_offset = xxhash.xxh32_intdigest(records.tobytes())
        return _blocks(
            records, (start_offset + block_indices) % self.tasks, scattered=True
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """The blocks that were sent, with one partition per task."""
        for stride in self._strides()[1:]:
            shuffled = blocks.repartitionById(self.tasks, "task")
            blocks = shuffled.mapInArrow(partial(self._relay, stride), BLOCK_SCHEMA)
        return blocks.repartitionById(self.tasks, "task")

    def open(self, block: pa.BinaryScalar) -> np.ndarray:
        """Decompress a block into its records."""
        byte_planes = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        return (
            byte_planes.reshape(self.layout.itemsize, -1)
            .T.copy()
            .view(self.layout)
            .ravel()
        )

    def _strides(self) -> list[int]:
        """Return the width of the task range that each hop narrows a record down to."""
        num_hops = max(1, math.ceil(math.log(self.tasks, self.fan_out)))
        return [
            math.ceil(self.tasks ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]

    def _forward(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        """Route one hop. A sender uses a fixed task in each range, so retries are deterministic."""
        task_ids = (self.address(records) >> np.uint64(32)).view(
            np.int64
        ) * self.tasks >> 32
        if stride > 1:
            range_start = task_ids // stride * stride
            task_ids = range_start + TaskContext.get().partitionId() % np.minimum(
                stride, self.tasks - range_start
            )
        if (task_ids[1:] < task_ids[:-1]).any():
            order = np.argsort(
                task_ids.astype(np.min_scalar_type(self.tasks)), kind="stable"
            )
            records = records.take(order)
            task_ids = task_ids[order]
        return _blocks(records, task_ids, scattered=False)

    def _relay(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scattered = batch["scattered"].to_numpy(zero_copy_only=False)
            yield batch.filter(scattered)
            for records in rebatch_records(
                map(self.open, batch["block"].filter(~scattered)), BATCH_BYTES
            ):
                yield self._forward(records, stride)


def _blocks(
    records: np.ndarray, task_ids: np.ndarray, scattered: bool
) -> pa.RecordBatch:
    """Encode one block per run of equal task ids, byte-shuffled so high bytes compress well."""
    offsets = run_offsets(task_ids)
    byte_planes = records.view(np.uint8).reshape(-1, records.dtype.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(byte_planes[:, low:high].copy())
        for low, high in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "task": task_ids[offsets[:-1]].astype(np.int32),
            "scattered": pa.repeat(scattered, len(blocks)),
            "block": pa.array(blocks, pa.binary()),
        }
    )
