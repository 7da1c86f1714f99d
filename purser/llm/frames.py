"""Shared Spark utilities for corpus operators: bounded batches, staging tables and join helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.columns import column
from purser.llm.arrays import slice_by_weight
from purser.runtime import make_scratch_path

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD = 16
MAX_BROADCAST_ROWS = 1_000_000
IDS_PER_TASK = 1_000_000

_RESULT_COLUMN = "computed columns"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null text with empty strings."""
    text = F.coalesce(sanitize_utf8(text_col), F.lit(""))
    texts = docs.select(column(id_col).cast("long").alias("doc_id"), text.alias("text"))
    return texts.filter(F.col("doc_id").isNotNull())


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    budget: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so a text or list column has at most `budget` elements.

    Python workers are reused, so unused Arrow memory is released after every batch.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for rows in slice_by_weight(
            length_fn(values).fill_null(0).to_numpy() + ROW_OVERHEAD, budget
        ):
            yield batch[rows]
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute_factory: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    schema: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema`, computing them from chunks of `source`.

    Each task calls `compute_factory` once, so the function it returns can keep per-task state.
    """
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    @F.arrow_udf(output_schema)
    def compute_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for chunk in iter_chunks(
            (pa.record_batch([array], ["source"]) for array in arrays), 0, budget
        ):
            yield pa.StructArray.from_arrays(compute(chunk["source"]), names)

    # Mark the UDF nondeterministic so a later filter on the new columns does not re-evaluate it.
    result_df = df.select(
        "*", compute_udf.asNondeterministic()(source).alias(_RESULT_COLUMN)
    )
    return (
        result_df.drop(*names).select("*", f"`{_RESULT_COLUMN}`.*").drop(_RESULT_COLUMN)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join to a materialized table of numeric keys, broadcasting it if small."""
    keys_df = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
    aliases = [f"wanted {name}" for name in keys.columns]
    keys_df = keys_df.toDF(*aliases)
    return df.join(
        keys_df,
        [df[key] == keys_df[alias] for key, alias in zip(keys.columns, aliases)],
        how,
    )


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, salt_by: str, per_task: int
) -> DataFrame:
    """Inner join that salts skewed keys to spread their rows across tasks.

    `dim_df` has one row per key, with a `uses` column counting the matching rows in `fact_df`.
    The salt is a hash of the `salt_by` column of `fact_df`. Salt counts are looked up first for
    hot keys only, using a broadcast join if there are few enough of them.
    """
    num_salts = F.greatest(F.lit(1), F.ceil(F.col("uses") / per_task))
    hot_keys = dim_df.filter(F.col("uses") > per_task).select(
        join_key, num_salts.alias("shares")
    )
    if hot_keys.count() <= MAX_BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("shares", F.lit(1)))
    salted_df = fact_df.join(hot_keys, join_key, "left").withColumn("salt", salt)
    replicated_df = dim_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop(
        "salt", "shares", "uses"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it finishes, unless the caller already set this config.

    By default, shuffle files stay on executor disks until garbage collection triggers cleanup.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


class Workspace:
    """Scratch directory on shared storage for one operator's intermediate data, deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, name)
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def new_path(self) -> str:
        """Return an unused path inside the workspace."""
        return f"{self._folder}/{next(self._numbers)}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet, which survives executor loss but not workspace cleanup."""
        path = self.new_path()
        with _eager_shuffle_cleanup(self._spark):
            df.write.option("parquet.block.size", 16 << 20).parquet(
                path, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)
