"""Lossless reading and writing of UTF-8 CSV files with headers. Input may be plain or gzipped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from purser.functions.columns import column, nan_to_null
from purser.runtime import staged
from purser.sources import csv_lines
from purser.sources.csv_records import list_records

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parse_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    whole_floats: bool = False,
) -> DataFrame:
    """Parse CSV files that share a header, validating each record with `csv_lines.parse_lines`.

    Each record has its starting `line_no`, its `n_lines`, and typed values in the `fields` struct.
    Columns that match `schema` (case-insensitively) take its name and type; other types are
    inferred. Large uncompressed files are read in parallel, even if they have multiline fields.
    """
    records = list_records(spark, path)
    header = csv_lines.header_of(records)
    declared_fields = {field.name.lower(): field for field in schema or []}
    fields = [declared_fields.get(name.lower()) for name in header]
    if undeclared_indices := [i for i, field in enumerate(fields) if field is None]:
        for i, dtype in zip(
            undeclared_indices,
            csv_lines.infer_types(records, len(header), undeclared_indices),
        ):
            fields[i] = StructField(header[i], DataType.fromDDL(dtype))
    location_columns = ["line_no", "n_lines"]
    parsed = csv_lines.parse_lines(
        records, StructType(fields), location_columns, whole_floats
    )

    # Source column names are arbitrary and may collide with metadata columns, so select by position.
    metadata_columns = parsed.columns[: -len(fields)]
    aliases = [f"_{i}" for i in range(len(fields))]
    fields_struct = F.struct(
        *(F.col(alias).alias(field.name) for alias, field in zip(aliases, fields))
    )
    return parsed.toDF(*metadata_columns, *aliases).select(
        *metadata_columns, fields_struct.alias("fields")
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Materialize the records from `parse_csv` as a typed table, so the input is parsed only once.

    Standard missing-value tokens become null. Nothing else is dropped silently: malformed quoting,
    an extra field or a type mismatch raises a `ValueError` that reports the location.
    """
    parsed = staged(parse_csv(spark, path, schema, whole_floats=True))
    first_error = F.min(F.struct("file_id", "line_no", "bad_column")).alias("first")
    errors_df = (
        parsed.dropna(subset="reason")
        .groupBy("reason")
        .agg(F.count("*").alias("n"), first_error)
    )
    if errors := sorted(errors_df.select("reason", "n", "first.*").collect()):
        messages = (
            f"{n} with {reason}, the first on line {line_no} of file {file_id}"
            + f" in {bad_column}" * bool(bad_column)
            for reason, n, file_id, line_no, bad_column in errors
        )
        raise ValueError(
            f"{path} has damaged records: {'; '.join(messages)}. Load it with load-csv"
        )
    return parsed.filter(F.col("outcome") == csv_lines.LOADED).select("fields.*")


def write_csv(
    df: DataFrame, path: str, mode: str = "error", quote_empty: bool = False
) -> None:
    """Write `df` losslessly as a directory of CSV part files. Missing values become empty fields.

    So do empty strings, unless `quote_empty` writes them as `""` to distinguish them from nulls.
    In a single-column table both are written as `""`, because readers skip blank lines.
    """
    df = nan_to_null(df)
    if len(df.columns) == 1:
        (name,), quote_empty = df.columns, True
        df = df.withColumn(name, F.coalesce(column(name).cast("string"), F.lit("")))
    df.write.csv(
        path,
        mode=mode,
        emptyValue='""' if quote_empty else "",
        lineSep="\n",
        **_CSV_OPTIONS,
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Only empty fields become null; strings such as `NA` are preserved."""
    # Spark reads an unquoted empty field as `nullValue`, so a sentinel that cannot occur in the
    # data keeps a quoted `""` as an empty string.
    null_sentinel = uuid.uuid4().hex if len(schema) > 1 else ""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        nullValue=null_sentinel,
        **_CSV_OPTIONS,
    )
