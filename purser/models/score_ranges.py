"""Count concordant pairs for AUC across several breakdowns, using a single sort by score."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.columns import column

BREAKDOWN_COLUMNS = ("group_column", "group_value")
BATCHES_PER_RANGE = 25

_PART_SCHEMA = (
    "group_column string, group_value string, "
    "_part double, _positives long, _negatives long, _lead double"
)


def compute_auc_parts(
    scored_df: DataFrame, by: Sequence[str], breakdowns: Sequence[str]
) -> DataFrame:
    """Compute `_positives`, `_negatives` and `_wins` per group and score segment `_part`.

    `scored_df` must have `_score`, `_positive` and the weight `_rows`. `_part` increases with the
    score, and `_wins` counts concordant pairs, with ties as half. Ties at a range's minimum or
    maximum score may span adjacent ranges, so those scores form separate parts that are merged in
    the final aggregation.
    """
    key_schema = scored_df.select(*map(column, by)).schema
    schema = StructType([*key_schema, *StructType.fromDDL(_PART_SCHEMA)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batched(filter(len, batches), BATCHES_PER_RANGE):
            for batch in pa.Table.from_batches(buffered).combine_chunks().to_batches():
                for name in breakdowns:
                    yield pa.record_batch(_parts(batch, by, name), schema.names)

    parts_df = (
        scored_df.orderBy("_score")
        .mapInArrow(count_pairs, schema)
        .dropna(subset="group_value")
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    return parts_df.groupBy(*map(column, by), *BREAKDOWN_COLUMNS, "_part").agg(
        positives.alias("_positives"),
        negatives.alias("_negatives"),
        (F.sum("_lead") + positives * (negatives / 2)).alias("_wins"),
    )


def _parts(batch: pa.RecordBatch, by: Sequence[str], name: str) -> list[pa.Array]:
    """Compute the partial AUC aggregates of one score range for one breakdown column.

    A part's `_lead` is its concordant pair count minus half of its positive-negative pairs.
    """
    keys = [batch[key] for key in (*by, name)]
    codes = [_codes(key) for key in keys]
    order = np.lexsort(codes)
    score, positive, weight = (
        batch[n].to_numpy()[order] for n in ("_score", "_positive", "_rows")
    )
    is_new_part = _key_change_mask(
        *(code[order] for code in codes), score > score.min(), score < score.max()
    )
    tie_starts = np.flatnonzero(is_new_part | _key_change_mask(score))
    part_starts = np.flatnonzero(is_new_part[tie_starts])

    positives, negatives = (
        np.add.reduceat(weight * mask, tie_starts) for mask in (positive, 1 - positive)
    )
    totals = [np.add.reduceat(counts, part_starts) for counts in (positives, negatives)]
    midpoints = (totals[1].cumsum() - totals[1] / 2).repeat(
        np.diff(part_starts, append=len(tie_starts))
    )
    lead = np.add.reduceat(
        positives * (negatives.cumsum() - negatives / 2 - midpoints), part_starts
    )

    *group_keys, values = (key.take(order[is_new_part]) for key in keys)
    metrics = map(pa.array, (score[is_new_part], *totals, lead))
    return [
        *group_keys,
        pa.repeat(name, len(values)).cast(values.type),
        values,
        *metrics,
    ]


def _codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values, including nulls, in a narrow integer type for fast sorting."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from the previous row."""
    return np.append(True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))
