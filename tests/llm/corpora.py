"""Synthetic text generators and single-machine reference implementations of the operators."""

import random
import re

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = "row source size count salt key digest pieces piece spans host leaf c0 place".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï  çödé 中文 🙂\x00 ▁marked▁ ",
    "it's 3.14 <|endoftext|>  x\n\n y 'll",
    "x" * 5_000,
    "ha " * 5_000,
]


def prose(seed, n_words, vocab_size=5_000):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeinorstlm")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def replace_random_words(words, seed, n_edits):
    """Return a copy of `words` with new words at `n_edits` random positions."""
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def documents(spark, texts):
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return table(spark, DOCS_SCHEMA, *enumerate(joined_texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def lower_words(text, pattern=r"[^ \t-\r]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingle_set(words, width=5):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_components(texts, width=5, percent=80):
    """Return (doc_id, n_shingles, component_id) rows by comparing all pairs of documents."""
    shingles_by_doc = {
        doc_id: shingle_set(lower_words(text), width) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles_by_doc}
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, other_shingles in shingles_by_doc.items():
            if other_id < doc_id and shingles and labels[doc_id] != labels[other_id]:
                n_common = len(shingles & other_shingles)
                if 100 * n_common >= percent * (
                    len(shingles) + len(other_shingles) - n_common
                ):
                    low, high = sorted((labels[doc_id], labels[other_id]))
                    labels = {
                        key: low if value == high else value
                        for key, value in labels.items()
                    }
    return [
        (doc_id, len(shingles_by_doc[doc_id]), labels[doc_id])
        for doc_id in shingles_by_doc
    ]
