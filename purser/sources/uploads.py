"""Read batches of uploaded CSV files that vary in header and compression and may be corrupt.

An uploads table has `file_id`, `file_name` and `file_bytes`. Spark's CSV reader requires the same
header in all files and cannot skip a corrupt file entirely, so tasks decode the bytes themselves
and split them into chunks at record boundaries. Spark then parses and casts records and fields.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.functions.columns import prevent_inlining
from purser.functions.csv_text import parse_value, unquote, nullify_missing_tokens

OK = "ok"
UNREADABLE = "unreadable"
WRONG_SUFFIX = "wrong_suffix"

CSV_SUFFIXES = (".csv", ".gz")

UPLOADS_SCHEMA = "file_id bigint, file_name string, file_bytes binary"

# Approximate chunk size. Files are chunked so that multiple tasks can parse them in parallel.
PIECE_BYTES = 2**20

_PIECES_SCHEMA = (
    "file_id long, status string, file_name string, header array<string>, text string"
)

# Quoting only begins at the start of a field, so an unescaped quote cannot consume later records.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
_WHOLE_RECORDS = re.compile(rf"(?:{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+[\r\n])*+")


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Load the files under a path as an uploads table. Spark limits binary files to 2 GB each."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def audit_uploads(uploads: DataFrame, label: str) -> DataFrame:
    """Return each file's `status` and, if ok, its shape and whether it has the label column."""
    chunks_by_file = _read_chunks(uploads).groupBy("file_id", "status")
    return chunks_by_file.agg(
        F.sum(F.regexp_count("text", F.lit(_RECORD))).alias("n_records"),
        F.max(F.array_size("header")).alias("n_columns"),
        F.bool_or(F.array_contains("header", label.lower())).alias("has_label"),
    )


def parse_uploads(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record with `status` ok, and one per rejected file with its `file_name`.

    Headers are matched to `schema` by name, ignoring case and order. Absent fields, missing-value
    tokens and values that cannot be parsed as their column's type become null.
    """

    def extract_field(index: int) -> Column:
        field = F.get("fields", F.col("places")[index])
        return (
            F.when(field.endswith('"'), unquote(field))
            .otherwise(field)
            .alias(f"text{index}")
        )

    file_cols = ["file_id", "status", "file_name"]
    positions = F.array(
        *(F.array_position("header", name.lower()) - 1 for name in schema.names)
    )
    chunks_df = (
        _read_chunks(uploads)
        .hint("rebalance")
        .withColumn("places", positions.cast("array<int>"))
    )
    matches = F.coalesce(
        F.regexp_extract_all("text", F.lit(_RECORD), 0), F.array(F.lit(""))
    )
    records_df = chunks_df.select(
        *file_cols, "places", F.explode(matches).alias("record")
    )
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    records_df = records_df.withColumn("fields", prevent_inlining(fields))
    typed_cols = (
        parse_value(nullify_missing_tokens(F.col(f"text{i}")), field.dataType).alias(
            field.name
        )
        for i, field in enumerate(schema)
    )
    return records_df.select(
        *file_cols, *map(extract_field, range(len(schema)))
    ).select(*file_cols, *typed_cols)


def _read_chunks(uploads: DataFrame) -> DataFrame:
    """Return the `text` chunks and `header` of each readable file, and one row per rejected file."""
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for upload in chain.from_iterable(zip(*batch.columns) for batch in batches):
            for row in _iter_file_chunks(*(scalar.as_py() for scalar in upload)):
                rows.append(row)
                buffered_size += len(row[-1] or row[1])
                if buffered_size >= PIECE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return uploads.select("file_id", "file_name", "file_bytes").mapInArrow(
        decode_batches, schema
    )


def _iter_file_chunks(file_id: int, name: str, content: bytes) -> Iterator[tuple]:
    """Return one file's rows for `_read_chunks`.

    The whole file is decoded first as validation, so a corrupt file produces no records.
    """
    if not name.lower().endswith(CSV_SUFFIXES):
        return iter([(file_id, WRONG_SUFFIX, name, None, None)])

    def open_text() -> io.TextIOWrapper:
        stream = io.BytesIO(content)
        decompressed = (
            gzip.GzipFile(fileobj=stream) if name.lower().endswith(".gz") else stream
        )
        return io.TextIOWrapper(decompressed, encoding="utf-8-sig", newline="")

    try:
        reader = open_text()
        first_chunk, is_single_chunk = reader.read(PIECE_BYTES), True
        while reader.read(PIECE_BYTES):
            is_single_chunk = False
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        first_chunk, is_single_chunk = "", True

    chunks = iter([first_chunk]) if is_single_chunk else _split_into_chunks(open_text())
    for chunk in chunks:
        if header_match := re.search(_RECORD, chunk):
            header = [field.lower() for field in next(csv.reader([header_match[0]]))]
            data_chunks = chain([chunk[header_match.end() :]], chunks)
            return ((file_id, OK, None, header, text) for text in data_chunks)
    return iter([(file_id, UNREADABLE, name, None, None)])


def _split_into_chunks(text: io.TextIOWrapper) -> Iterator[str]:
    """Yield the text in chunks that end at record boundaries."""
    buffer = ""
    while data := text.read(max(PIECE_BYTES, len(buffer))):
        buffer += data
        if end := _WHOLE_RECORDS.match(buffer).end():
            yield buffer[:end]
            buffer = buffer[end:]
    yield buffer
