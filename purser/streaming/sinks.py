"""Streaming sinks with exactly-once semantics across restarts on the same output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from purser.session import state_on_disk
from purser.sources.output import VersionedParquetStore, OutputFolder

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


class Sink:
    """The output table, checkpoint location and trigger of one streaming query.

    With a trigger interval such as `every="1 minute"`, the query runs until stopped. Without one,
    it processes all available data and stops, to be restarted by a scheduler.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str, every: str | None
    ) -> None:
        self.output = OutputFolder(spark, path, f"{table} stream")
        self.table, self.every = table, every

    def append(self, stream: DataFrame, partition_by: Sequence[str] = ()) -> RunningJob:
        """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
        writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
        query = self._start(writer.option("path", self.output.path(self.table)))
        return RunningJob(
            query, lambda: self.output.read_table(self.table, stream.schema)
        )

    def keep_current(
        self, aggregate_df: DataFrame, report_fn: Transform = lambda df: df
    ) -> RunningJob:
        """Apply `report_fn` to a streaming aggregate and write a new version after each batch."""
        store = VersionedParquetStore(
            self.output, self.table, report_fn(aggregate_df).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.write(report_fn(batch_df), batch_id)

        writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
            write_batch
        )
        return RunningJob(self._start(writer), store.read_last)

    def keep_total(
        self, changelog_df: DataFrame, delta_fn: Transform, report_fn: Transform
    ) -> RunningJob:
        """Maintain a running total by merging each batch's deltas into the previous version.

        `report_fn` aggregates the union of the previous version and the output of `delta_fn`, so
        its result must include every column that `delta_fn` returns.
        """
        delta_cols = delta_fn(changelog_df).columns
        store = VersionedParquetStore(
            self.output, self.table, report_fn(delta_fn(changelog_df)).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_df = store.read([batch_id - 1]).select(delta_cols)
            store.write(report_fn(previous_df.union(delta_fn(batch_df))), batch_id)

        writer = changelog_df.writeStream.outputMode("update").foreachBatch(write_batch)
        return RunningJob(self._start(writer), store.read_last)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = self.output.path("progress")
        with state_on_disk(self.output.spark):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
