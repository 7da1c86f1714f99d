"""Output folders and versioned Parquet storage for job results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.functions.columns import column
from purser.runtime import create_small_df, run_concurrently
from purser.sources import csv_files, storage

SUMMARY_DOCUMENT = "summary"
RUNNING_SUMMARY = {"status": "running"}
PREVIOUS_RUN_DIR = "_earlier"

_OWNER_MARKER = "_PURSER"
_LATEST = "_LATEST"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def has_document(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named JSON document exists in a job's output folder."""
    return storage.is_file(spark, f"{folder}/{name}.json")


def read_document(spark: SparkSession, folder: str, name: str) -> Any:
    """Read a JSON document from a job's output folder without modifying the folder."""
    if not has_document(spark, folder, name):
        raise FileNotFoundError(f"{folder} holds no saved {name}")
    return json.loads(storage.read_text(spark, f"{folder}/{name}.json"))


class OutputFolder:
    """A job's folder of named outputs, each replacing the same output of a previous run.

    The folder must be empty or owned by the same job, and is never itself overwritten, so a
    mistyped path cannot cause data loss. A previous run's summary is immediately reset to
    `RUNNING_SUMMARY`, so it never describes outputs that are being replaced. Replaced tables are
    archived under `PREVIOUS_RUN_DIR` by name and timestamp rather than deleted.
    """

    def __init__(self, spark: SparkSession, root: str, job: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        marker_path = self.path(_OWNER_MARKER)
        if storage.is_file(spark, marker_path):
            owner = storage.read_text(spark, marker_path).strip()
            if owner != job:
                raise FileExistsError(
                    f"{root} belongs to the {owner} job, not to the {job} job"
                )
            if has_document(spark, self.root, SUMMARY_DOCUMENT):
                self.write_document(SUMMARY_DOCUMENT, RUNNING_SUMMARY)
        elif any(
            not name.startswith(_OWNER_MARKER)
            for name in storage.children(spark, self.root)
        ):
            raise FileExistsError(
                f"{root} holds other files; choose an empty output folder"
            )
        else:
            storage.write_text(spark, marker_path, f"{job}\n")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self._vacated(name))
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a saved Parquet table with its columns in `schema` order."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*map(column, schema.names))

    def write_csv(
        self, name: str, df: DataFrame, quote_empty: bool = True
    ) -> DataFrame:
        """Write a folder of CSV part files and read it back."""
        csv_files.write_csv(df, self._vacated(name), quote_empty=quote_empty)
        return csv_files.read_exported_csv(self.spark, self.path(name), df.schema)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the reports concurrently as CSV under `reports/` and read them back."""
        writes = (
            partial(self.write_csv, f"reports/{name}", df)
            for name, df in reports.items()
        )
        return dict(zip(reports, run_concurrently(self.spark, *writes)))

    def write_document(self, name: str, document: Any) -> None:
        """Serialise a document to `<name>.json`."""
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        storage.write_text(self.spark, self.path(f"{name}.json"), text + "\n")

    def learn_once(self, name: str, fit_fn: Callable[[], Any]) -> Any:
        """Load the named document, calling `fit_fn` to create it only if it does not exist."""
        if not has_document(self.spark, self.root, name):
            self.write_document(name, fit_fn())
        return read_document(self.spark, self.root, name)

    def _vacated(self, name: str) -> str:
        """Archive any existing output with this name and return its now unused path."""
        path = self.path(name)
        if storage.exists(self.spark, path):
            version = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
            storage.move(
                self.spark, path, self.path(f"{PREVIOUS_RUN_DIR}/{name}/{version}")
            )
        return path


class VersionedParquetStore:
    """Atomic Parquet writes keyed by batch ID or version number.

    Each attempt writes to its own folder and is committed by Spark's success marker, so an
    interruption or replay never affects existing data. Assumes a single writer.
    """

    def __init__(self, output: OutputFolder, name: str, schema: StructType) -> None:
        self.spark = output.spark
        self.root = output.path(name)
        self.schema = schema

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version, unless that version is already committed."""
        if self._committed(version):
            # A replayed batch must still be computed, or the stream's state would not advance.
            df.write.format("noop").mode("append").save()
        else:
            attempt_path = f"{self.root}/{version:010d}/{uuid.uuid4().hex}"
            df.write.option(_SUCCESS_MARKER_CONF, True).parquet(attempt_path)
            storage.write_text(self.spark, f"{self.root}/{_LATEST}", str(version))

    def last_number(self) -> int | None:
        """Return the latest committed version, using the marker file to avoid a full listing."""
        marker_path = f"{self.root}/{_LATEST}"
        has_marker = storage.is_file(self.spark, marker_path)
        latest = (
            int(storage.read_text(self.spark, marker_path))
            if has_marker
            else max([0, *self._numbers()])
        )
        while self._committed(latest + 1):
            latest += 1
        return next(filter(self._committed, range(latest, -1, -1)), None)

    def read_last(self) -> DataFrame:
        """Read the latest committed version, for snapshot tables."""
        version = self.last_number()
        return self.read([] if version is None else [version])

    def read_all(self) -> DataFrame:
        """Read all committed versions, for append-only tables."""
        return self.read(self._numbers())

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, skipping any that are not committed."""
        committed_paths = list(filter(None, map(self._committed, versions)))
        if not committed_paths:
            return create_small_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*committed_paths)

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, filter(str.isdigit, storage.children(self.spark, self.root)))
        )

    def _committed(self, version: int) -> str | None:
        folder = f"{self.root}/{version:010d}"
        attempts = (
            f"{folder}/{name}" for name in sorted(storage.children(self.spark, folder))
        )
        return next(
            (
                a
                for a in attempts
                if storage.is_file(self.spark, f"{a}/{_SUCCESS_MARKER}")
            ),
            None,
        )
