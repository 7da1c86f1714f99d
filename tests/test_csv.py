"""Tests for CSV reading and writing. All malformed lines and corrupt files are synthetic."""

import gzip
import io
import random
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.csv_text import MISSING_TOKENS
from purser.manifest import STUDY_SCHEMA
from purser.queries import loading
from purser.runtime import make_scratch_path
from purser.sources import csv_files, uploads
from purser.sources.output import OutputFolder
from purser.sources.tables import read_table
from tests.awkward_tables import to_csv_text
from tests.support import (
    INF,
    NAN,
    assert_rows,
    physical_plan,
    read_pandas,
    table,
    values,
)

SCHEMA = StructType().add("id", "long").add("note", "string").add("price", "double")
UPLOADS_SCHEMA = uploads.UPLOADS_SCHEMA
TEXTS_STRATEGY = st.lists(
    st.text(" ,\"\\#'\t\r\nNAé𝓂", max_size=6), min_size=150, max_size=200
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_arbitrary_text_round_trips(spark, texts):
    rows = list(enumerate([*texts, None, "\r\n", "\ufeffmark"]))
    df = table(spark, "id int, text string", *rows)
    output = OutputFolder(spark, make_scratch_path(spark, "csv"), "test")
    assert_rows(output.write_csv("texts", df), rows)
    assert_rows(
        output.write_csv("texts", df, quote_empty=False),
        [(i, t or None) for i, t in rows],
    )


def test_written_csv_is_readable_by_pandas(spark, output):
    rows = [(1, ' a,"b"\\\nñ ', 0.1 + 0.2), (2, "x\ry", 1e-300)]
    rows += [(3, "", NAN), (2**63 - 1, "z", -INF)]
    written_df = output.write_csv(
        "out", table(spark, SCHEMA.toDDL(), *rows), quote_empty=False
    )
    expected = [*rows[:2], (3, None, None), rows[3]]
    assert_rows(written_df, expected, rel=0)
    part_files = Path(output.path("out")).glob("part-*.csv")
    pdf = pd.concat(pd.read_csv(path, dtype=str) for path in part_files).sort_values(
        "id"
    )
    assert pdf.note.fillna("").tolist() == [note for _, note, _ in rows]
    assert pdf.price.dropna().map(float).tolist() == [0.1 + 0.2, 1e-300, -INF]


def test_single_column_csv_preserves_null_rows(spark, output):
    rows = [("a",), (None,), (" ",), (None,)]
    assert_rows(output.write_csv("out", table(spark, "text string", *rows)), rows)


@pytest.mark.parametrize("name", ["plain.csv", "packed.csv.gz", "LOUD.CSV.GZ"])
def test_read_table_infers_schema(spark, tmp_path, name):
    lines = [["Id", "Gappy", "Flag", "Note.1", "Day", "Blank"]]
    lines += [
        [i, token, "True", token, "2020-01-01", ""]
        for i, token in enumerate(MISSING_TOKENS)
    ]
    lines += [[99, 7, "false", ' Niño, "x"\ny ', "2020-01-02", ""]]
    content = to_csv_text(lines, "\r\n").encode("utf-8-sig")
    (tmp_path / name).write_bytes(
        gzip.compress(content) if "gz" in name.lower() else content
    )

    df = read_table(spark, str(tmp_path / name))
    assert df.columns == lines[0]
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint double boolean string string double".split()
    expected = [(i, None, True, None, "2020-01-01", None) for i in range(19)]
    assert_rows(df, [*expected, (99, 7.0, False, ' Niño, "x"\ny ', "2020-01-02", None)])


def test_explicit_schema_renames_reorders_and_requires_columns(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("PRICE,Extra,Id\n1,x,2\nNA,y,3.0\n")
    assert csv_files.read_csv(spark, str(path), SCHEMA).columns == [
        "price",
        "Extra",
        "id",
    ]
    df = read_table(spark, str(path), SCHEMA.toDDL(), ["id", "price"])
    assert_rows(df, [(2, 1.0), (3, None)])
    with pytest.raises(ValueError, match=r"missing columns \['note'\]"):
        read_table(spark, str(path), SCHEMA.toDDL())


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        ('2,"cut,1', "1 with quoting, the first on line 3"),
        ("2,b,1,extra", "1 with too_many_fields, the first on line 3"),
        ("2,b,free", "1 with bad_number, the first on line 3 of file 1 in price"),
    ],
)
def test_malformed_file_raises_with_error_location(spark, tmp_path, damaged, complaint):
    (tmp_path / "t.csv").write_text(
        f"id,note,price\n1,a,1\n{damaged}\n" + "3,c,1\n" * 100
    )
    with pytest.raises(ValueError, match=complaint):
        read_table(spark, str(tmp_path / "t.csv"), SCHEMA.toDDL())


@pytest.mark.parametrize(
    "piece_bytes", [uploads.PIECE_BYTES, 10], ids=["whole", "in pieces"]
)
def test_uploads_are_aligned_by_header_or_rejected_entirely(
    spark, monkeypatch, piece_bytes
):
    monkeypatch.setattr(uploads, "PIECE_BYTES", piece_bytes)
    large_csv = b"id,note\n" + b"7,x\n" * 30_000
    files = [
        (
            "a.csv",
            b'\xef\xbb\xbfPrice,other,ID\r\n\r\n1.5,"x\r\ny",1\r\nfree\r\n2,,3,extra',
        ),
        (
            "b.CSV.GZ",
            gzip.compress(b'note\n" a ""b""\r\nc"\n') + gzip.compress(b"NA\n"),
        ),
        ("header.csv", b"id,note,price"),
        ("many.gz", gzip.compress(large_csv)),
        ("cut.gz", gzip.compress(large_csv)[:-5]),
        ("plain.gz", large_csv),
        ("latin.csv", large_csv + b"8,\xf1\n"),
        ("blank.csv", b"\n\n"),
        ("notes.json", large_csv),
    ]
    df = table(spark, UPLOADS_SCHEMA, *((i, *file) for i, file in enumerate(files)))
    rejected = [(i, "unreadable") for i in (4, 5, 6, 7)] + [(8, "wrong_suffix")]
    rejected = [(*file, None, None, None) for file in rejected]

    shapes = [(3, 3, True), (2, 1, False), (0, 3, True), (30_000, 2, True)]
    accepted = [(i, "ok", *shape) for i, shape in enumerate(shapes)]
    assert_rows(uploads.audit_uploads(df, "Id"), accepted + rejected)

    records = [
        (0, "ok", 1, None, 1.5),
        (0, "ok", None, None, None),
        (0, "ok", 3, None, 2.0),
    ]
    records += [(1, "ok", None, ' a "b"\r\nc', None), (1, "ok", None, None, None)]
    records += [(3, "ok", 7, "x", None)] * 30_000
    parsed = uploads.parse_uploads(df, SCHEMA)
    assert_rows(parsed.drop("file_name"), records + rejected)
    assert_rows(parsed.select("file_name").dropna(), [(name,) for name, _ in files[4:]])


def test_large_upload_is_split_across_partitions(spark):
    content = to_csv_text(
        [SCHEMA.names, *((i, hash(i / 7), i) for i in range(300_000))]
    ).encode()
    parsed = uploads.parse_uploads(
        table(spark, UPLOADS_SCHEMA, (1, "huge.csv", content)), SCHEMA
    )
    partition_counts = (
        parsed.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    sizes = values(partition_counts, "count")
    assert sum(sizes) == 300_000 and max(sizes) < 200_000


def test_parse_uploads_scans_once_and_tolerates_unescaped_quote(spark, folder):
    table(
        spark, UPLOADS_SCHEMA, (1, "a.csv", b'id,note\n1,5" nail\n2,"b"\n')
    ).write.parquet(folder)
    parsed = uploads.parse_uploads(spark.read.parquet(folder), SCHEMA)
    assert physical_plan(parsed).count("FileScan") == 1
    assert_rows(parsed.select("id", "note"), [(1, '5" nail'), (2, "b")])


def test_sample_uploads_match_pandas(spark, any_dir):
    schema = StructType.fromDDL(STUDY_SCHEMA)
    converters = {"bigint": int, "double": float, "string": str}
    records, audit = [], []
    for file_id, name, content in read_pandas(any_dir, "study_files").itertuples(
        index=False
    ):
        compression = "gzip" if name.lower().endswith(".gz") else None
        if name.lower().endswith(".json"):
            audit.append((file_id, "wrong_suffix", None, None, None))
            continue
        try:
            pdf = pd.read_csv(io.BytesIO(content), compression=compression, dtype=str)
        except EOFError:
            audit.append((file_id, "unreadable", None, None, None))
            continue
        pdf = pdf.rename(columns=str.lower)
        audit.append((file_id, "ok", *pdf.shape, "survived" in pdf))
        for row in pdf.reindex(columns=schema.names).itertuples(index=False):
            casts = (converters[field.dataType.simpleString()] for field in schema)
            records.append(
                (
                    file_id,
                    *(None if pd.isna(v) else cast(v) for v, cast in zip(row, casts)),
                )
            )
    assert_rows(loading.read_csv_gzip(spark, any_dir), records)
    assert_rows(loading.csv_file_audit(spark, any_dir), audit)
