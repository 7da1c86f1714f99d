"""Identify licenses by conditional compression and confirm them with a word-level diff.

A block that restates a template compresses far better with that template as a Zstandard raw
dictionary. The size reduction is only used to rank templates. Every template with enough vocabulary
overlap is also compared with the block word by word, because compression cannot distinguish
"version 2" from "version 3" or detect a "not", and may save almost nothing on a short notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.llm.frames import iter_chunks, select_id_and_text
from purser.llm.license_templates import standard_templates

# Every template matches this pattern, so text that is far from any match can be skipped.
LICENSE_CUE_PATTERN = (
    r"licen[cs]e|copyright|permission|redistribut|rights\W+reserved|public\W+domain"
    r"|creative\W+commons|gplv|cc[\s-]by|cc0"
)
# Words that change what a license grants. A number that differs from the template also does.
NEGATIONS = frozenset("not no never non nor t".split())
SIGNIFICANT_WORDS = NEGATIONS | frozenset(
    "only except without later lesser affero nc nd sa commercial noncommercial noderivatives "
    "sharealike".split()
)
SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}

MAX_DIFFERENCE = 0.15
BLOCK_CACHE_SIZE = 1024

FINDING_SCHEMA = (
    "doc_id long, start long, end long, license string, confirmed boolean, reduction double, "
    "missing_words array<string>, added_words array<string>"
)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SENTENCE_BREAK = re.compile(r"[.!?]\s|\n\s*\n")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    cues: str = LICENSE_CUE_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per license statement found in each document, without a shuffle.

    `templates` are (license, text) pairs, defaulting to `standard_templates`; the `cues` regex must
    match each of them. A finding includes the zero-based character range [`start`, `end`), the
    differing words, and `reduction`: the bytes the template saves when compressing the block,
    relative to the bytes it saves on its own text. A finding is `confirmed` unless the differences
    change the meaning or the statement is negated. Case and punctuation are ignored, and ties go to
    the earlier template.

    Null and empty texts produce no findings, rows with a null id are dropped, duplicate rows
    produce duplicate findings, and other columns are ignored.
    """
    templates = list(standard_templates() if templates is None else templates)
    schema = StructType.fromDDL(FINDING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, cues)
        for chunk in iter_chunks(batches):
            rows = [
                {"doc_id": doc["doc_id"]} | finding
                for doc in chunk.to_pylist()
                for finding in matcher.findings(doc["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.where(F.col("text").rlike(f"(?i){cues}")).mapInArrow(
        scan_partition, schema
    )


def _words(text: str) -> list[str]:
    return [
        SPELLING_VARIANTS.get(word, word)
        for word in map(str.lower, _WORD.findall(text))
    ]


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Create a compressor whose tables are small enough to keep one instance per template."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=1 << 13, min_match=4
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _to_padded_bytes(words: Sequence[str]) -> bytes:
    """Encode words with padding, since Zstandard skips matches at the very start and end."""
    return f"{'':8}{' '.join(words)}{'':24}".encode()


@dataclass(frozen=True)
class _Match:
    """An alignment of a template with the word range [`first`, `last`) of a block."""

    first: int
    last: int
    equal: int
    missing: list[str]
    added: list[str]


class _Template:
    def __init__(
        self, license_: str, text: str, baseline: zstandard.ZstdCompressor
    ) -> None:
        self.license, self.words = license_, _words(text)
        self.allowed = int(MAX_DIFFERENCE * len(self.words))
        encoded = _to_padded_bytes(self.words)
        self.compress = _compressor(encoded).compress
        self.own_saving = max(
            1, len(baseline.compress(encoded)) - len(self.compress(encoded))
        )

    def may_match(self, vocabulary: set[str]) -> bool:
        """Return False only if `vocabulary` lacks more template words than `compare` allows."""
        return sum(word not in vocabulary for word in self.words) <= self.allowed

    def compare(self, words: Sequence[str]) -> _Match | None:
        """Diff the words around the longest common run, returning None if too many differ."""
        anchor = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        offset = max(0, anchor.b - anchor.a - self.allowed)
        window = words[offset : anchor.b - anchor.a + len(self.words) + self.allowed]
        edits = SequenceMatcher(None, self.words, window, autojunk=False).get_opcodes()
        equal_spans = [
            (start, end) for tag, _, _, start, end in edits if tag == "equal"
        ]
        if not equal_spans:
            return None
        first = equal_spans[0][0]
        last = equal_spans[-1][1]
        edits = [edit[1:] for edit in edits if edit[0] != "equal"]
        missing = [word for start, end, _, _ in edits for word in self.words[start:end]]
        added_runs = (
            window[max(start, first) : min(end, last)] for _, _, start, end in edits
        )
        added = [word for run in added_runs for word in run]
        if max(len(missing), len(added)) > self.allowed:
            return None
        return _Match(
            offset + first,
            offset + last,
            len(self.words) - len(missing),
            missing,
            added,
        )


class LicenseMatcher:
    """Finds license statements in one text at a time, with an LRU cache of per-block results."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], cues: str = LICENSE_CUE_PATTERN
    ) -> None:
        self._plain = _compressor(_to_padded_bytes([]))
        self._templates = [
            _Template(name, text, self._plain) for name, text in templates
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._reach = 2 * max((len(text) for _, text in templates), default=1)
        self._longest = 2 * max(
            (len(template.words) for template in self._templates), default=1
        )
        self._block_findings = lru_cache(BLOCK_CACHE_SIZE)(self._read_block)

    def findings(self, text: str) -> Iterator[dict]:
        """Yield all findings in `text`, ordered by position."""
        for start, end in self._blocks(text):
            for finding in self._block_findings(text[start:end]):
                yield finding | {
                    "start": start + finding["start"],
                    "end": start + finding["end"],
                }

    def _blocks(self, text: str) -> list[list[int]]:
        """Return spans of cue sentences plus context, merged where one license may cover them."""
        blocks: list[list[int]] = []
        for cue in self._cues.finditer(text):
            low, high = max(0, cue.start() - self._reach), min(
                len(text), cue.end() + self._reach
            )
            next_breaks = [
                match.end() for match in _SENTENCE_BREAK.finditer(text, cue.end(), high)
            ]
            end = next_breaks[1] if len(next_breaks) > 1 else high
            if blocks and cue.start() - blocks[-1][1] < self._reach // 4:
                blocks[-1][1] = end
            else:
                prev_breaks = [
                    match.end()
                    for match in _SENTENCE_BREAK.finditer(text, low, cue.start())
                ]
                blocks.append(
                    [
                        max([low, *prev_breaks[-1:], *(blocks[-1] if blocks else ())]),
                        end,
                    ]
                )
        return blocks

    def _read_block(self, block: str) -> list[dict]:
        """Find a block's statements by taking the best match, then searching both sides of it."""
        words = _words(block)
        spans = [word.span() for word in _WORD.finditer(block)]
        findings, stack = [], [(0, len(words))]
        while stack:
            low, high = stack.pop()
            stop = min(high, low + 3 * self._longest)
            best = self._winner(words[low:stop])
            if stop < high and (best is None or best[2].first >= 2 * self._longest):
                stack.append((low + self._longest, high))
                if best is None:
                    continue
                stop = high = low + 2 * self._longest
                best = self._winner(words[low:stop])
            if best is None:
                continue
            template, reduction, match = best
            first, last = low + match.first, low + match.last
            negations = [
                word for word in words[max(low, first - 2) : first] if word in NEGATIONS
            ]
            if negations and _SENTENCE_BREAK.search(
                block, spans[max(low, first - 2)][0], spans[first][0]
            ):
                negations = []
            findings.append(
                {
                    "start": spans[first][0],
                    "end": spans[last - 1][1],
                    "license": template.license,
                    "confirmed": not negations and _has_same_meaning(match),
                    "reduction": reduction,
                    "missing_words": match.missing,
                    "added_words": negations + match.added,
                }
            )
            stack += [(low, first), (last, high)]
        return _deduplicate_findings(findings)

    def _winner(self, words: list[str]) -> tuple[_Template, float, _Match] | None:
        """Return the best (template, reduction, match) by word diff, breaking ties by reduction."""
        if not self._cues.search(" ".join(words)):
            return None
        data = _to_padded_bytes(words)
        vocabulary = set(words)
        candidates = [
            template for template in self._templates if template.may_match(vocabulary)
        ]
        baseline_size = len(self._plain.compress(data))
        reductions = [
            (t, (baseline_size - len(t.compress(data))) / t.own_saving)
            for t in candidates
        ]
        ranked = sorted(reductions, key=lambda entry: -entry[1])
        comparisons = [(t, reduction, t.compare(words)) for t, reduction in ranked]
        return max(
            (entry for entry in comparisons if entry[2]),
            key=lambda entry: entry[2].equal
            - len(entry[2].missing)
            - len(entry[2].added),
            default=None,
        )


def _has_same_meaning(match: _Match) -> bool:
    """Check that the diff is harmless: clause numbers may be dropped, but no number replaced."""
    number_changed = all(
        any(w[0].isdigit() for w in words) for words in (match.missing, match.added)
    )
    version_missing = any("." in word for word in match.missing)
    return not (number_changed or version_missing) and SIGNIFICANT_WORDS.isdisjoint(
        match.missing + match.added
    )


def _deduplicate_findings(findings: list[dict]) -> list[dict]:
    """Sort findings by position and drop duplicates caused by overlapping search windows."""
    deduplicated: list[dict] = []
    for finding in sorted(
        findings, key=lambda finding: (finding["start"], -finding["end"])
    ):
        if not deduplicated or finding["start"] >= deduplicated[-1]["end"]:
            deduplicated.append(finding)
    return deduplicated
