"""Find and remove training documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purser.llm.frames import Workspace, filter_by_keys
from purser.llm.phrase_index import PhraseIndex
from purser.runtime import staged


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return each document's `n_words`, matched word count `n_hit` and sorted `item_ids`.

    `docs` requires `doc_id` and `text`, `benchmark` requires `item_id` and `text`; other columns
    are ignored. See `PhraseIndex.search` for the matching rules. A null or empty text has no words.
    Rows with a null `doc_id` are dropped, and rows with the same `doc_id` are merged using their
    maximum length and the union of their matches. An item with a null id counts towards `n_hit`
    but is not listed in `item_ids`. An empty benchmark produces no matches.
    """
    with Workspace(docs.sparkSession, "phrase-index") as workspace:
        index = PhraseIndex.build(docs, workspace.new_path())
        matches = index.search(benchmark, window, slop)
        word_counts = staged(
            index.documents().groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
        )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.lit(0), F.col("end") - F.greatest("start", prev_max_end)
    )
    hits = (
        matches.withColumn("fresh", newly_covered)
        .groupBy("doc_id")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have a `doc_id` and match no benchmark item."""
    with Workspace(docs.sparkSession, "phrase-index") as workspace:
        matches = PhraseIndex.build(docs, workspace.new_path()).search(
            benchmark, window, slop
        )
    return filter_by_keys(
        docs.filter(F.col("doc_id").isNotNull()), matches.select("doc_id"), "anti"
    )
