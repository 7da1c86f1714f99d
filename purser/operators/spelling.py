"""Correct typos by fuzzy matching text against a vocabulary of valid spellings.

Similarity scoring runs in Python, so it is computed once per distinct value and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.functions.similarity import Vocabulary
from purser.operators.duplicates import drop_duplicates
from purser.operators.frequencies import count_frequencies
from purser.operators.joins import Lookup, normalise_join_key
from purser.runtime import repartition_across_cores, run_concurrently

DEFAULT_CUTOFF = 0.7

# Target sizes of the vocabulary shard and the block of values that each search holds in memory.
SHARD_BYTES = 16 * 2**20
BLOCK_BYTES = 2**20

# Maximum number of spellings in each task's LRU cache during stateless correction.
REMEMBERED_SPELLINGS = 2**16

Vocabularies = Mapping[str, Sequence[str]]

_MATCH_FIELDS = ["similarity", "word"]
_MATCH_SCHEMA = "similarity double, word string"


def build_typo_mapping(
    counts_df: DataFrame, vocabularies: Vocabularies, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Map each value in a `by_level` table to its `corrected` value, `similarity` and `status`."""
    _validate_cutoff(cutoff)

    @F.pandas_udf(_MATCH_SCHEMA)
    def find_closest(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        indexes = {name: Vocabulary(words) for name, words in vocabularies.items()}
        for names, values in batches:
            matches = [
                indexes[name].closest(value, cutoff)
                for name, value in zip(names, values)
            ]
            yield pd.DataFrame(matches, columns=_MATCH_FIELDS)

    # Mark the UDF nondeterministic to prevent predicate pushdown. Otherwise a later filter would
    # be pushed below the aggregation and call the UDF for every row.
    match = find_closest.asNondeterministic()("column_name", "value")
    filtered_df = counts_df.where(F.col("column_name").isin(*vocabularies))
    scored_df = repartition_across_cores(filtered_df, "value").withColumn(
        "match", match
    )
    matched_word = F.col("match.word")
    return scored_df.select(
        *(column(name) for name in counts_df.columns if name != "typed"),
        F.coalesce(matched_word, "value").alias("corrected"),
        "match.similarity",
        F.when(matched_word.isNull(), "unmatched")
        .when(matched_word == F.col("value"), "valid")
        .otherwise("corrected")
        .alias("status"),
    )


def find_corrections(
    counts_df: DataFrame, vocabularies: Vocabularies, cutoff: float
) -> Lookup:
    """Build the lookup of corrections for `apply_corrections` from a `count_frequencies` table."""
    corrected_df = build_typo_mapping(counts_df, vocabularies, cutoff).where(
        F.col("status") == "corrected"
    )
    return Lookup.of(corrected_df.select("column_name", "value", "corrected"))


def apply_corrections(
    df: DataFrame, corrections: Lookup, columns: Sequence[str]
) -> DataFrame:
    """Replace the misspellings that `corrections` lists for each of the columns."""
    for name in columns:
        mapping_df = corrections.table.where(F.col("column_name") == name)
        mapping_df = mapping_df.select("value", F.col("corrected").alias("_corrected"))
        joined_df = replace(corrections, table=mapping_df).join(
            df, {"value": column(name)}
        )
        df = joined_df.withColumn(name, F.coalesce("_corrected", column(name))).drop(
            "_corrected"
        )
    return df


def correct_typos(
    df: DataFrame, vocabularies: Vocabularies, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Replace each value with the closest match in its column's vocabulary.

    Nulls and values whose best similarity is below `cutoff` are left unchanged.
    """
    columns = list(vocabularies)
    if not columns:
        return df
    corrections = find_corrections(count_frequencies(df, columns), vocabularies, cutoff)
    return apply_corrections(df, corrections, columns)


def correct_typos_stateless(
    df: DataFrame, vocabularies: Vocabularies, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Correct typos like `correct_typos`, but as a stateless projection for streaming DataFrames.

    Only misspelled values are sent to the UDF, and each task caches matches to avoid rescoring.
    """
    _validate_cutoff(cutoff)

    def correct_column(value: Column, words: Sequence[str]) -> Column:
        @F.pandas_udf("string")
        def find_closest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            cached_match = lru_cache(REMEMBERED_SPELLINGS)(Vocabulary(words).closest)
            for typos in batches:
                mapping = {
                    typo: cached_match(typo, cutoff)[1]
                    for typo in typos.dropna().unique()
                }
                yield typos.map(mapping).astype(object)

        return F.coalesce(find_closest(F.when(~value.isin(*words), value)), value)

    return df.withColumns(
        {
            name: correct_column(column(name), words)
            for name, words in vocabularies.items()
        }
    )


def fuzzy_lookup_join(
    rows: DataFrame,
    name: str,
    table: DataFrame,
    table_name: str,
    table_key: str,
    columns: Sequence[str],
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Join each row to the entry in `table` with the most similar name, ignoring case.

    Adds `matched_name`, `similarity`, `table_key` and `columns`. Entries are deduplicated by name,
    keeping the smallest key, so the join preserves the row count.
    """
    _validate_cutoff(cutoff)
    lookup_df = table.withColumn("matched_name", normalise_join_key(table_name)).dropna(
        subset="matched_name"
    )
    lookup_df = lookup_df.select("matched_name", *map(column, [table_key, *columns]))
    entries, values = run_concurrently(
        rows.sparkSession,
        lambda: Lookup.of(
            drop_duplicates(lookup_df, ["matched_name"], table_key).drop("n_copies")
        ),
        lambda: Lookup.of(
            rows.select(normalise_join_key(name).alias("_value")).dropna().distinct()
        ),
    )
    matches_df = _find_best_matches(values, entries, cutoff)
    resolved_df = entries.join(
        matches_df, {"matched_name": F.col("matched_name")}, "inner"
    )
    return Lookup.of(resolved_df).join(rows, {"_value": normalise_join_key(name)})


def _find_best_matches(values: Lookup, entries: Lookup, cutoff: float) -> DataFrame:
    """Return the best `matched_name` and its `similarity` for each distinct `_value` with a match.

    Exact matches are resolved with an equi-join. The remaining values are split into blocks and
    fuzzy matched against an index of the vocabulary, which is sharded once it exceeds
    `SHARD_BYTES`. Each block-shard search returns only the best match per value.
    """
    words_df = entries.table.select(F.col("matched_name").alias("word"))
    is_exact_match = F.col("_value") == F.col("word")
    exact_df = values.table.join(words_df, is_exact_match).withColumn(
        "similarity", F.lit(1.0)
    )
    unmatched_df = values.table.join(words_df, is_exact_match, "left_anti")

    def search_shard(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        vocabulary = Vocabulary(shard["word"])
        matches = [
            (value, *vocabulary.closest(value, cutoff)) for value in block["_value"]
        ]
        return pd.DataFrame(matches, columns=["_value", *_MATCH_FIELDS]).dropna()

    num_cores = words_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(entries.size_bytes / SHARD_BYTES), 1)
    num_blocks = max(
        math.ceil(values.size_bytes / BLOCK_BYTES), math.ceil(num_cores / num_shards)
    )
    replicated_values_df = _replicate_to_blocks(
        unmatched_df, "_value", ("block", num_blocks), ("shard", num_shards)
    )
    replicated_words_df = _replicate_to_blocks(
        words_df, "word", ("shard", num_shards), ("block", num_blocks)
    )
    value_groups, word_groups = (
        repartition_across_cores(replicated_df, "block", "shard").groupBy(
            "block", "shard"
        )
        for replicated_df in (replicated_values_df, replicated_words_df)
    )
    schema = f"_value string, {_MATCH_SCHEMA}"
    candidates_df = (
        value_groups.cogroup(word_groups)
        .applyInPandas(search_shard, schema)
        .unionByName(exact_df)
    )
    best_df = candidates_df.groupBy("_value").agg(
        F.max(F.struct(*_MATCH_FIELDS)).alias("best")
    )
    return best_df.select(
        "_value", F.col("best.word").alias("matched_name"), "best.similarity"
    )


def _replicate_to_blocks(
    df: DataFrame, text: str, hash_dim: tuple[str, int], replica_dim: tuple[str, int]
) -> DataFrame:
    """Hash the `text` column into one `hash_dim` bucket and copy it to every `replica_dim` bucket.

    Each dimension is a pair of output column name and number of buckets.
    """
    (hash_col, num_buckets), (replica_col, num_replicas) = hash_dim, replica_dim
    return df.select(
        text,
        F.pmod(F.xxhash64(text), F.lit(num_buckets)).cast("int").alias(hash_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _validate_cutoff(cutoff: float) -> None:
    if not 0 < cutoff <= 1:
        raise ValueError(f"cutoff must be above 0 and at most 1, not {cutoff}")
