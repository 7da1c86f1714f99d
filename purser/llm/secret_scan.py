"""Detect and redact secrets: a broad regex finds candidates, a random forest drops false positives.

The forest is trained with MLlib and compiled to one SQL expression, so a scan is a single
projection of built-in functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.llm.secret_features import (
    CONTEXT_CHARS,
    GAP_AND_CANDIDATE_PATTERN,
    features,
)

MASK = "[SECRET]"

_SPLIT_MARKER = "\x1f"


@dataclass(frozen=True)
class SecretScanner:
    """Secret classifier backed by a random forest compiled to SQL.

    `votes_sql` computes the fraction of trees that classify `piece.features` as a secret; store it
    as text to persist the model. In all methods, null text has no candidates, a null or missing
    path is treated as empty, and a score equal to `threshold` counts as a secret.
    """

    votes_sql: str
    threshold: float = 0.5

    @classmethod
    def train(
        cls, findings: DataFrame, num_trees: int = 31, max_depth: int = 9, seed: int = 7
    ) -> SecretScanner:
        """Train on all `findings`, with columns `value`, `before`, `after`, `path` and `is_secret`.

        `before` and `after` hold the text around the value. Unlabelled findings are ignored and
        null strings are treated as empty. With no labelled findings there are no known false
        positives, so every candidate is classified as a secret.
        """
        inputs = [
            F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
        ]
        labelled = findings.filter(F.col("is_secret").isNotNull())
        if labelled.isEmpty():
            return cls("1D")
        training_df = labelled.select(
            array_to_vector(features(*inputs)).alias("features"),
            F.col("is_secret").cast("double").alias("label"),
        )
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(training_df)
        votes = (
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        )
        return cls(f"({' + '.join(votes)}) / {num_trees}")

    def scan(
        self, docs: DataFrame, text_col: str = "text", path_col: str | None = None
    ) -> DataFrame:
        """Add `n_candidates`, `n_secrets` and `redacted`, the text with each secret masked.

        All rows are preserved, including duplicates, as are all columns except those overwritten by
        the new ones.
        """

        def is_secret(piece: Column) -> Column:
            return piece["score"] >= self.threshold

        def redact_piece(piece: Column) -> Column:
            redacted_value = F.when(is_secret(piece), MASK).otherwise(piece["value"])
            return F.concat_ws("", piece["gap"], redacted_value)

        row = (
            F.col("row")
            .withField("n_candidates", F.zeroifnull(F.array_size("pieces") - 1))
            .withField(
                "n_secrets", F.zeroifnull(F.array_size(F.filter("pieces", is_secret)))
            )
            .withField(
                "redacted", F.array_join(F.transform("pieces", redact_piece), "")
            )
        )
        return self._judged(docs, text_col, path_col).select(F.inline(F.array(row)))

    def redact(
        self, docs: DataFrame, text_col: str = "text", path_col: str | None = None
    ) -> DataFrame:
        """Mask every secret in `text_col`, preserving the rows and columns of `docs`."""
        inputs = column(text_col).alias("text"), _path_or_empty(path_col).alias("path")
        scanned = self.scan(
            docs.select(F.struct("*").alias("original"), *inputs), "text", "path"
        )
        return scanned.select(
            *(
                (
                    F.col("redacted") if name == text_col else F.col("original")[name]
                ).alias(name)
                for name in docs.columns
            )
        )

    def findings(
        self, docs: DataFrame, text_col: str = "text", path_col: str | None = None
    ) -> DataFrame:
        """Return one row per candidate for review, in the schema that `train` expects.

        Also includes `doc_id`, the candidate's 0-based character offset `start`, and its `score`.
        Input rows with the same id, text and path are deduplicated.
        """
        inputs = column(text_col).alias("text"), _path_or_empty(path_col).alias("path")
        scored = self._judged(docs.select("doc_id", *inputs), "text", "path")
        keys = ["doc_id", "path", "text_hash"]
        pieces = scored.select(
            "row.doc_id",
            "row.path",
            F.xxhash64("row.text").alias("text_hash"),
            "pieces",
        ).select(*keys, F.posexplode("pieces"))
        size = (F.length("col.gap") + F.length("col.value")).alias("size")
        fields = ["value", "before", "after", "score"]
        candidates = pieces.filter("col.value IS NOT NULL")
        candidates = candidates.select(
            *keys, "pos", size, *(f"col.{name}" for name in fields)
        ).distinct()
        start = F.sum("size").over(Window.partitionBy(*keys).orderBy("pos")) - F.length(
            "value"
        )
        is_secret = (F.col("score") >= self.threshold).alias("is_secret")
        return candidates.select(
            "doc_id", start.alias("start"), "path", *fields, is_secret
        )

    def _judged(
        self, docs: DataFrame, text_col: str, path_col: str | None
    ) -> DataFrame:
        """Return each input `row` with its text split into scored `pieces`.

        Each piece is a `gap` followed by a candidate `value`; the last piece has no value.
        """
        pieces = _split_on_candidates(
            column(text_col).cast("string"), _path_or_empty(path_col)
        )
        score_sql = f"""transform(pieces, piece -> struct(
            piece.gap AS gap, piece.value AS value, piece.before AS before, piece.after AS after,
            IF(piece.value IS NULL, NULL, {self.votes_sql}) AS score))"""
        split_df = docs.select(F.struct("*").alias("row"), pieces.alias("pieces"))
        # Explode a one-element array so Catalyst does not inline the scan into every use of it.
        return split_df.select(
            "row", F.explode(F.array(F.expr(score_sql))).alias("pieces")
        )


def _path_or_empty(path_col: str | None) -> Column:
    return (
        F.coalesce(column(path_col).cast("string"), F.lit(""))
        if path_col
        else F.lit("")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _split_on_candidates(text: Column, path: Column) -> Column:
    """Split a text around its candidates and compute the context and features of each.

    A single regex pass inserts `_SPLIT_MARKER` at every boundary. Texts that already contain the
    marker fall back to two passes.
    """

    def build_pieces(parts: Column) -> Column:
        def build_piece(gap: Column, index: Column) -> Column:
            value = F.get(parts["values"], index)
            preceding_text = F.concat_ws("", F.get(parts["values"], index - 1), gap)
            before = F.right(preceding_text, F.lit(CONTEXT_CHARS))
            after = F.left(F.get(parts["gaps"], index + 1), F.lit(CONTEXT_CHARS))
            return F.struct(
                gap.alias("gap"),
                value.alias("value"),
                F.when(value.isNotNull(), before).alias("before"),
                after.alias("after"),
                F.when(value.isNotNull(), features(value, before, after, path)).alias(
                    "features"
                ),
            )

        return F.transform(parts["gaps"], build_piece)

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(GAP_AND_CANDIDATE_PATTERN), group)

    def with_gaps(values: Column, gaps: Column) -> Column:
        count = F.array_size(values)
        gaps = F.when(count == 0, F.array(text)).otherwise(F.slice(gaps, 1, count + 1))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    def deinterleave(parts: Column) -> Column:
        values = F.filter(parts, lambda part, index: (index % 2 == 1) & (part != ""))
        return with_gaps(values, F.filter(parts, lambda _, index: index % 2 == 0))

    delimited = F.regexp_replace(
        text, GAP_AND_CANDIDATE_PATTERN, f"$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}"
    )
    single_pass = _let(F.split(delimited, _SPLIT_MARKER), deinterleave)
    two_pass = _let(
        F.array_remove(extract_group(2), ""),
        lambda values: with_gaps(values, extract_group(1)),
    )
    return _let(
        F.when(text.contains(_SPLIT_MARKER), two_pass).otherwise(single_pass),
        build_pieces,
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's `toDebugString` output to nested SQL IF expressions."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(int(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return (
        left
        if left == right
        else f"IF(piece.features[{feature}] <= {threshold}D, {left}, {right})"
    )
