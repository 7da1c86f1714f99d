"""Ingestion and export queries: CSV parsing, uploads, writes, unions and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser import manifest
from purser.functions.columns import nan_to_null
from purser.operators.relational import union_labelled
from purser.plans import ingest, upsert
from purser.runtime import make_scratch_path
from purser.sources import csv_lines, uploads
from purser.sources.output import OutputFolder
from purser.sources.tables import load


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid manifest lines into a typed table, converting missing-value tokens to null."""
    lines_df = load(spark, data_dir, "manifest_lines")
    return ingest.load_manifests(lines_df, make_scratch_path(spark, "manifests")).table


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed manifest lines with a reason, so they can be fixed and resubmitted."""
    lines_df = load(spark, data_dir, "manifest_lines")
    return ingest.check_manifests(lines_df, make_scratch_path(spark, "manifests")).table


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each manifest file to reveal schema drift caused by dirty values."""
    column_names = StructType.fromDDL(manifest.PASSENGER_SCHEMA).names
    return csv_lines.infer_schema_by_file(
        load(spark, data_dir, "manifest_lines"), column_names
    )


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs in read order, so records stay identifiable after filtering."""
    return csv_lines.number_records(load(spark, data_dir, "manifest_lines"))


def read_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable plain and gzip uploads, aligning columns by header name."""
    files_df = load(spark, data_dir, "study_files")
    return ingest.load_uploads(files_df, make_scratch_path(spark, "uploads")).table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload for modelling: its status, its shape and whether it has the label column."""
    return uploads.audit_uploads(load(spark, data_dir, "study_files"), manifest.LABEL)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the manifest through CSV, which is lossless except for empty strings and NaN."""
    output_folder = OutputFolder(spark, make_scratch_path(spark, "csv"), "CSV copy")
    return output_folder.write_csv(
        "passengers", load(spark, data_dir, "passengers"), quote_empty=False
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the manifest and labelled study table by column name, tagging each row's source."""
    tables = {
        name: load(spark, data_dir, name) for name in ("passengers", "study_passengers")
    }
    return nan_to_null(union_labelled(tables, "origin"))


def upsert_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each passenger's latest feed message into the manifest."""
    passengers_df, feed_df = (
        load(spark, data_dir, name) for name in ("passengers", "passenger_feed")
    )
    result = upsert.upsert_passengers(
        passengers_df, feed_df, make_scratch_path(spark, "merged")
    )
    return result.table.drop("recorded_at")
