"""A copy-on-write table, range-partitioned by key so that updates rewrite only affected files."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.columns import column
from purser.runtime import create_small_df
from purser.sources.output import OutputFolder, has_document, read_document

# Min and max target rows per part file. Within these bounds, a table gets one file per core.
PART_ROW_LIMITS = (1_000, 4_000_000)


class PartFile(NamedTuple):
    """A Parquet file covering the key range from its `lowest` up to the next part's `lowest`."""

    lowest: int
    file: str
    rows: int


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current snapshot of a `KeyedTable` without modifying the job's output folder."""
    metadata = read_document(spark, folder, name)
    parts = [PartFile(*part) for part in metadata["parts"]]
    return _read_parts(spark, folder, parts, StructType.fromJson(metadata["schema"]))


def _read_parts(
    spark: SparkSession, folder: str, parts: Sequence[PartFile], schema: StructType
) -> DataFrame:
    if not parts:
        return create_small_df(spark, [], schema.toDDL())
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*(f"{folder}/{part.file}" for part in parts))


class KeyedTable:
    """A table of part files under `<name>/`, with the current snapshot listed in `<name>.json`.

    An update writes new part files and then replaces the metadata, so a crash leaves either the
    old or the new version. The key must be a unique integer, and a single writer is assumed.
    """

    def __init__(
        self, output: OutputFolder, name: str, schema: StructType, key: str
    ) -> None:
        self.output = output
        self.name = name
        self.schema = schema
        self.key = key
        self.version, self.parts = 0, []
        if has_document(output.spark, output.root, name):
            metadata = read_document(output.spark, output.root, name)
            self.version = metadata["version"]
            self.parts = [PartFile(*p) for p in metadata["parts"]]

    def read(self, part_indices: Sequence[int] | None = None) -> DataFrame:
        """Read the part files at `part_indices`, or all of them by default."""
        parts = (
            self.parts
            if part_indices is None
            else [self.parts[i] for i in part_indices]
        )
        return _read_parts(self.output.spark, self.output.root, parts, self.schema)

    def touched_by(self, changes: DataFrame) -> list[int]:
        """Return the indices of the part files whose key range covers any key in `changes`."""
        keys = changes.select(column(self.key)).dropna()
        indices_df = keys.select(
            self._range_of([part.lowest for part in self.parts])
        ).distinct()
        return sorted(
            index for index, in indices_df.collect() if index < len(self.parts)
        )

    def replace(
        self, part_indices: Sequence[int], df: DataFrame, max_rows: int
    ) -> None:
        """Commit a version replacing the parts at `part_indices` with `df` (at most `max_rows` rows)."""
        replaced_indices = set(part_indices)
        retained_parts = [
            part for i, part in enumerate(self.parts) if i not in replaced_indices
        ]
        # Partition by contiguous run of replaced parts, so no new file overlaps a retained key range.
        run_lower_bounds = [
            self.parts[i].lowest for i in part_indices if i - 1 not in replaced_indices
        ]
        spark = self.output.spark
        data_dir = f"{self.name}/{uuid.uuid4().hex}"
        rows_per_core = (
            max_rows + sum(p.rows for p in retained_parts)
        ) / spark.sparkContext.defaultParallelism
        num_partitions = max(
            1, math.ceil(max_rows / np.clip(rows_per_core, *PART_ROW_LIMITS))
        )
        partitioned_df = df.repartitionByRange(num_partitions, column(self.key))
        partitioned_df = partitioned_df.withColumn(
            "stretch", self._range_of(run_lower_bounds)
        )
        partitioned_df.write.partitionBy("stretch").parquet(self.output.path(data_dir))

        schema = StructType(self.schema.fields[:]).add("stretch", "integer")
        file_path = F.concat(
            F.lit(f"{data_dir}/stretch="), "stretch", F.lit("/"), "_metadata.file_name"
        )
        rows_by_file = (
            spark.read.schema(schema)
            .parquet(self.output.path(data_dir))
            .groupBy(file_path)
        )
        file_stats = rows_by_file.agg(F.min(column(self.key)), F.count("*")).collect()
        parts = sorted(
            [
                *retained_parts,
                *(
                    PartFile(min_key, path, count)
                    for path, min_key, count in file_stats
                ),
            ]
        )
        metadata = {
            "version": self.version + 1,
            "schema": self.schema.jsonValue(),
            "parts": parts,
        }
        self.output.write_document(self.name, metadata)
        self.version, self.parts = self.version + 1, parts

    def _range_of(self, lower_bounds: Sequence[int]) -> Column:
        """Return the index of the range containing each key; keys below all ranges map to 0."""
        if len(lower_bounds) < 2:
            return F.lit(0)
        boundaries = np.array(lower_bounds[1:], np.int64)

        @F.pandas_udf("int")
        def find_range_index(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(boundaries, keys, "right"), dtype="int32")

        return find_range_index(column(self.key))
