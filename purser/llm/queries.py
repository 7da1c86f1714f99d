"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm import unigram
from purser.llm.decontamination import compute_contamination
from purser.llm.jaccard import similarity_classes
from purser.llm.license_scan import scan_licenses
from purser.llm.main_text import extract_main_text
from purser.llm.neighbours import NeighbourIndex, select_valid_vectors
from purser.llm.passages import repeated_passages
from purser.llm.quality import QualityModel
from purser.llm.secret_examples import generate_synthetic_findings
from purser.llm.secret_scan import SecretScanner
from purser.llm.token_shards import TokenStore
from purser.runtime import make_scratch_path, spread

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"

JUNK, TOXIC, CLEAN = range(3)
MIN_CLEAN_PROBABILITY = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map labels to ordinal grades: junk < well-formed but toxic < clean; null if unknown."""
    is_well_formed = F.col("quality") == 1
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(is_well_formed & (F.col("toxic") == 1), TOXIC)
        .when(is_well_formed & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the ordinal quality model on the labelled documents in the data directory."""
    ratings = labels_to_grades(table(spark, data_dir, "labels"))
    return QualityModel.train(table(spark, data_dir, "documents"), ratings)


def train_secret_scanner(spark: SparkSession) -> SecretScanner:
    """Train the secret scanner's random forest on the built-in synthetic findings."""
    return SecretScanner.train(generate_synthetic_findings(spark))


def load_piece_model() -> unigram.UnigramModel:
    """Load the production SentencePiece vocabulary."""
    return unigram.UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    scored = train_quality_model(spark, data_dir).score(
        _read_documents(spark, data_dir), CLEAN
    )
    keep = (F.col("tail_probability") >= MIN_CLEAN_PROBABILITY).alias("keep")
    return scored.select("doc_id", "expected_grade", "tail_probability", keep)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return similarity_classes(_read_documents(spark, data_dir))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both occurrences of every passage of 50 or more words repeated across documents.

    `is_repeat` marks the later occurrence, which deduplication would remove.
    """
    repeat_cols = ["doc_id", "start", "end"]
    source_cols = ["source_doc_id", "source_start", "source_end"]
    passages = repeated_passages(_read_documents(spark, data_dir))
    occurrences = passages.select(
        *repeat_cols, *source_cols, "similarity", F.lit(True)
    ).union(passages.select(*source_cols, *repeat_cols, "similarity", F.lit(False)))
    return occurrences.toDF(
        *repeat_cols,
        *(f"other_{name}" for name in repeat_cols),
        "similarity",
        "is_repeat",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark 10-grams and the items it matches."""
    report = compute_contamination(
        _read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded = unigram.encode(
        _read_documents(spark, data_dir), load_piece_model(), verify=True
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, then read them back to report on each document."""
    docs = table(spark, data_dir, "documents")
    output_dir = make_scratch_path(spark, "tokens")
    return TokenStore.write(
        docs, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE)
    ).read(with_ids=False)


def secret_redactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, secret count and redacted text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    scanned = train_secret_scanner(spark).scan(docs, path_col="source")
    return scanned.select("doc_id", "n_candidates", "n_secrets", "redacted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    index = NeighbourIndex.build(
        select_valid_vectors(table(spark, data_dir, "embeddings"))
    )
    return index.search(
        index.rows.filter(F.col("vec_id") % 100 == 0), index.calibrate()
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    articles = extract_main_text(table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every license statement in the documents, with its position and any modified wording."""
    return scan_licenses(table(spark, data_dir, "documents"))
