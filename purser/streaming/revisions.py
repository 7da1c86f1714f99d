"""Convert a stream of versioned records to a changelog for aggregating each key's latest record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from purser.functions.columns import column

# Keys that differ only in this many low bits share one state entry and one Python call.
BLOCK_BITS = 10


def build_changelog(
    stream: DataFrame, key: str, version: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Emit `columns` for each key's new latest record (`sign` 1) and the one it supersedes (-1).

    The key and `version` columns must be integers, and the latter non-null; rows with a null key
    are ignored. A batch only accesses state for its own keys' blocks, regardless of history size.
    Each Arrow batch is reduced to its latest record per key before the shuffle to limit skew from
    hot keys.
    """
    version_cols = [f"version{i}" for i in range(len(version))]

    def get_latest_records(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(
            version_cols, ascending=False, kind="stable"
        ).drop_duplicates("key")

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            [pa.deserialize_pandas(state.get[0]).assign(sign=-1)]
            if state.exists
            else []
        )
        current = pd.concat(previous) if previous else None
        for batch in batches:
            current = get_latest_records(
                pd.concat([current, batch.assign(sign=1)], ignore_index=True)
            )
        state.update((pa.serialize_pandas(current, preserve_index=False).to_pybytes(),))
        upserts = current[current["sign"] == 1]
        retractions = [pdf[pdf["key"].isin(upserts["key"])] for pdf in previous]
        yield pd.concat([upserts, *retractions])[["record", "sign"]]

    record = F.struct(*map(column, columns))
    keyed_df = stream.where(column(key).isNotNull()).select(
        F.shiftright(column(key), BLOCK_BITS), column(key), *version, F.to_json(record)
    )
    keyed_df = keyed_df.toDF("block", "key", *version_cols, "record")
    blocks = keyed_df.mapInPandas(
        lambda batches: map(get_latest_records, batches), keyed_df.schema
    ).groupBy("block")
    changelog_df = blocks.applyInPandasWithState(
        update_state,
        "record string, sign long",
        "records binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_record = F.from_json("record", stream.select(*map(column, columns)).schema)
    return changelog_df.select(parsed_record.alias("record"), "sign").select(
        "record.*", "sign"
    )
