"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
All stages except the last return the columns of `documents`. Run the pipeline with

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm import queries, unigram
from purser.llm.decontamination import drop_contaminated
from purser.llm.jaccard import drop_near_duplicates
from purser.runtime import staged
from purser.session import build_session


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk, toxic, blank and null texts using a model trained on the labels in `data_dir`.

    If there are no labels, only blank and null texts are dropped.
    """
    model = queries.train_quality_model(spark, data_dir)
    return model.select(docs, queries.CLEAN, queries.MIN_CLEAN_PROBABILITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; drop rows with a null id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or have a null id."""
    return drop_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = queries.train_secret_scanner(spark).redact(docs, path_col="source")
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` per row. Null or empty text has no tokens."""
    encoded_df = unigram.encode(
        docs.select("doc_id", "text"), queries.load_piece_model()
    )
    return encoded_df.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
