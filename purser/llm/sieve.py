"""Find records with duplicate keys among billions of records with unique keys.

Counts are capped at `ceiling` to limit skew from hot keys: each batch of about a million records
sends at most that many records per key to the key's task, and scatters the rest across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from purser.llm.arrays import run_offsets, stable_argsort
from purser.llm.exchange import BATCH_BYTES, BLOCK_SCHEMA, Exchange, rebatch_records
from purser.llm.frames import iter_chunks


def record_rows(records: np.ndarray, _counts: np.ndarray) -> pa.RecordBatch:
    """Convert records to one row each, with `key` as a signed integer. Usable as a `finalize_fn`."""
    columns = {
        name: np.ascontiguousarray(records[name]) for name in records.dtype.names
    }
    return pa.record_batch(columns | {"key": columns["key"].view(np.int64)})


@dataclass(frozen=True)
class KeyFrequencyFilter:
    """Counts the records of an exchange by their shuffle key, `exchange.address`."""

    exchange: Exchange
    ceiling: int
    batch_bytes: int = BATCH_BYTES

    def repeated(
        self,
        texts: DataFrame,
        extract_fn: Callable[[pa.RecordBatch], np.ndarray],
        finalize_fn: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `finalize_fn` to the records with duplicate keys and their capped counts.

        `extract_fn` converts a chunk of `texts` to records. Input partitions are sorted first, so a
        task retried after an executor loss routes every record the same way as its first attempt.
        """

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in rebatch_records(
                map(extract_fn, iter_chunks(batches)), self.batch_bytes
            ):
                capped, overflow = self._split(records)
                yield self.exchange.send(capped)
                yield self.exchange.scatter(overflow)

        def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records, counts in self._counted(batches):
                if len(records):
                    yield finalize_fn(records, counts)

        blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            send, BLOCK_SCHEMA
        )
        return self.exchange.deliver(blocks).mapInArrow(receive, schema)

    def _split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by key and split into the first `ceiling` records per key and the overflow."""
        keys = np.ascontiguousarray(self.exchange.address(records))
        order = stable_argsort(keys)
        keys = keys.take(order)
        is_overflow = np.zeros(len(records), bool)
        is_overflow[self.ceiling :] = keys[self.ceiling :] == keys[: -self.ceiling]
        return records.take(order[~is_overflow]), records.take(order[is_overflow])

    def _counted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield one task's duplicate-key records and counts, flushing overflow once detected."""
        buffer = [np.empty(0, self.exchange.layout)]
        new_bytes = 0
        for batch in batches:
            for is_scattered, block in zip(
                batch["scattered"].to_pylist(), batch["block"]
            ):
                records = self.exchange.open(block)
                if not is_scattered:
                    buffer.append(records)
                    new_bytes += records.nbytes
                    if new_bytes < self.batch_bytes:
                        continue
                    capped, records = self._split(np.concatenate(buffer))
                    buffer, new_bytes = [capped], 0
                yield records, np.full(len(records), self.ceiling)
        capped, overflow = self._split(np.concatenate(buffer))
        run_lengths = np.diff(run_offsets(self.exchange.address(capped)))
        counts = np.repeat(run_lengths, run_lengths)
        yield (
            np.concatenate([capped.compress(counts > 1), overflow]),
            np.concatenate([counts[counts > 1], np.full(len(overflow), self.ceiling)]),
        )
