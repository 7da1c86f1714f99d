"""Streaming deduplication without a watermark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from purser.functions.columns import column, is_floating_point, nan_to_null


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per distinct combination of `keys`, converting NaN to null.

    There is no watermark, so late data is never dropped and every key stays in state indefinitely;
    use the RocksDB state store for large streams. Spark shuffles all duplicates of a key to one
    task, so each Arrow batch is deduplicated locally first to limit skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    # State keys are compared bytewise, so add zero to normalise -0.0 to 0.0.
    normalised_keys = {
        name: column(name) + 0 for name in keys if is_floating_point(stream, name)
    }
    normalised_df = nan_to_null(stream).withColumns(normalised_keys)
    return normalised_df.mapInArrow(
        deduplicate_batches, normalised_df.schema
    ).dropDuplicates(keys)
