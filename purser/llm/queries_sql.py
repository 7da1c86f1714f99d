"""Brute-force DuckDB reference SQL for the corpus queries. Assumes unique document ids."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_PUNCTUATION_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _runs(table: str, id_col: str, token_pattern: str, ngram_size: int) -> str:
    """Build SQL that returns one row per word.

    Each row has the word's 1-based position (`place`), the text's word count (`n_words`) and the
    n-gram starting at that word (`run`).
    """
    lowercase_text = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {id_col}, place, n_words,
           list(word) OVER (PARTITION BY {id_col} ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (SELECT {id_col}, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM (SELECT {id_col}, regexp_extract_all({lowercase_text}, '{token_pattern}') AS words FROM {table}))"""


BENCHMARK_OVERLAP = f"""
WITH runs AS ({_runs("documents", "doc_id", _PUNCTUATION_TOKEN_PATTERN, 10)}),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, run
    FROM ({_runs("benchmark", "item_id", _PUNCTUATION_TOKEN_PATTERN, 10)})
    WHERE len(run) = least(n_words, 10)),
openings AS (
    SELECT doc_id, place, run[:width] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM runs)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
          FROM openings JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM documents
LEFT JOIN (SELECT doc_id, n_words FROM runs WHERE place = 1) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run
    FROM ({_runs("documents", "doc_id", _WHITESPACE_TOKEN_PATTERN, 5)})
    WHERE len(run) = least(n_words, 5)),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM sets own JOIN sets other ON own.run = other.run AND own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 80 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id) USING (doc_id)
"""
