"""Write a corpus as compressed token shards that support random access by document.

A store is a directory containing `shards/`, with files in the `purser.llm.seekable` format, and
`manifest/`, a Parquet table with one row per shard. Each task attempt writes to a unique file name
and only attempts that Spark commits appear in the manifest, so a lost executor leaves at most an
orphaned file. Executors access the store through PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from purser.llm.arrays import from_lists, lengths_to_offsets, slice_by_weight, to_lists
from purser.llm.byte_bpe import TextEncoder
from purser.llm.frames import ROW_OVERHEAD, iter_chunks, select_id_and_text
from purser.llm.memo import MEMO_CHUNK_BYTES
from purser.llm.seekable import FrameReader, FrameWriter

SHARD_TEXT_BYTES = 128 << 20
IDS_PER_BATCH = 1 << 20
MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored as shards under `path`."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        eos_id: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize each text in full, append `eos_id`, and write the documents sorted by id.

        Each shard covers about `shard_bytes` of text. A null or empty text is stored as just
        `eos_id`. Rows with a null id are dropped; rows with duplicate ids are all stored, sorted by
        text. Other columns are ignored. Empty input produces an empty store. Fails if the store
        already exists.
        """
        sc = docs.sparkSession.sparkContext
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        bytes_per_token = 2 if max_token_id < 1 << 16 else 4
        broadcast_tokenizer = sc.broadcast(tokenizer_json)
        shards_uri = _qualify_path(docs.sparkSession, f"{path}/shards")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = iter_chunks(batches, budget=MEMO_CHUNK_BYTES)
            if (first_chunk := next(chunks, None)) is not None:
                encoder = TextEncoder(broadcast_tokenizer.value)
                yield _write_shard(
                    chain([first_chunk], chunks),
                    shards_uri,
                    encoder,
                    bytes_per_token,
                    eos_id,
                )

        texts = select_id_and_text(docs, id_col, text_col)
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD)).first()[0] or 0
        )
        min_partitions = min(sc.defaultParallelism, total_bytes // MEMO_CHUNK_BYTES)
        sorted_texts = texts.repartitionByRange(
            max(1, min_partitions, total_bytes // shard_bytes), "doc_id"
        )
        sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text")
        sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )
        return cls(docs.sparkSession, path)

    def manifest(self) -> DataFrame:
        """Return one row per shard, with `start`, the token count of all preceding shards."""
        shards = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest"
        )
        running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
        return shards.withColumn("start", running_total - F.col("n_tokens"))

    def read(
        self, doc_ids: list[int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Read all documents, or only those in `doc_ids` without decompressing any other frames.

        Returns `doc_id`, `start` (the token count of all preceding documents), `n_tokens`,
        `ids_crc32` (of the token ids as little-endian 32-bit integers) and, if `with_ids`,
        `token_ids`. Requested ids that are not stored are skipped; a corrupt frame fails the job.
        """
        shards = self.manifest()
        shards_uri = _qualify_path(self.spark, f"{self.path}/shards")
        requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield from _read_shard(shards_uri, shard, requested_ids, with_ids)

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        schema += ", token_ids array<int>" if with_ids else ""
        return shards.repartition(max(1, shards.count())).mapInArrow(
            read_shards, schema
        )


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI, so PyArrow opens the same location as Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_shard(
    chunks: Iterator[pa.RecordBatch],
    shards_uri: str,
    encoder: TextEncoder,
    bytes_per_token: int,
    eos_id: int,
) -> pa.RecordBatch:
    """Stream sorted documents into a new shard and return its manifest row."""
    fs, directory = FileSystem.from_uri(shards_uri)
    fs.create_dir(directory)
    row = {"file": f"{uuid.uuid4().hex}.zst", "first_doc_id": None, "last_doc_id": None}
    n_docs = n_tokens = 0
    with fs.open_output_stream(f"{directory}/{row['file']}", None, 1 << 20) as stream:
        writer = FrameWriter(stream, bytes_per_token)
        for chunk in chunks:
            doc_ids = chunk["doc_id"].to_pylist()
            token_ids, offsets = from_lists(encoder(chunk["text"]))
            token_ids, offsets = np.insert(
                token_ids, offsets[1:], eos_id
            ), offsets + np.arange(len(offsets))
            for doc_id, (start, end) in zip(doc_ids, pairwise(offsets.tolist())):
                writer.add(doc_id, token_ids[start:end])
            if not n_docs:
                row["first_doc_id"] = doc_ids[0]
            row["last_doc_id"] = doc_ids[-1]
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
        writer.finish()
    return pa.RecordBatch.from_pylist([row | {"n_docs": n_docs, "n_tokens": n_tokens}])


def _read_shard(
    shards_uri: str, shard: dict, requested_ids: np.ndarray | None, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's requested documents, skipping the file if none fall in its id range."""
    if requested_ids is not None:
        requested_ids = requested_ids[
            (requested_ids >= shard["first_doc_id"])
            & (requested_ids <= shard["last_doc_id"])
        ]
        if not len(requested_ids):
            return
    fs, directory = FileSystem.from_uri(shards_uri)
    with fs.open_input_file(f"{directory}/{shard['file']}") as stream:
        reader = FrameReader(stream)
        frames = np.arange(len(reader.doc_ids))
        if requested_ids is not None:
            frames = frames[np.isin(reader.doc_ids, requested_ids)]
        for batch_slice in slice_by_weight(
            np.diff(reader.starts)[frames], IDS_PER_BATCH
        ):
            documents = [
                reader.ids(frame).astype("<i4") for frame in frames[batch_slice]
            ]
            lengths = np.array([len(ids) for ids in documents], np.int64)
            columns = {
                "doc_id": reader.doc_ids[frames[batch_slice]],
                "start": reader.starts[frames[batch_slice]] + shard["start"],
                "n_tokens": lengths,
                "ids_crc32": np.array([zlib.crc32(ids) for ids in documents], np.int64),
            }
            if with_ids:
                columns["token_ids"] = to_lists(
                    np.concatenate(documents), lengths_to_offsets(lengths)
                )
            yield pa.record_batch(columns)
