"""Fuzzy matching of a value against a vocabulary using Ratcliff/Obershelp similarity."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from difflib import SequenceMatcher

import numpy as np


class Vocabulary:
    """Valid spellings with an inverted character index, so that few need a full comparison."""

    def __init__(self, words: Iterable[str]) -> None:
        self._words = list(words)
        self._lengths = np.array([len(word) for word in self._words])
        inverted_index = defaultdict(list)
        for index, word in enumerate(self._words):
            for key in _number_letter_occurrences(word):
                inverted_index[key].append(index)
        self._holders = {
            key: np.array(indexes) for key, indexes in inverted_index.items()
        }

    def closest(
        self, value: str, cutoff: float
    ) -> tuple[float, str] | tuple[None, None]:
        """Return the best (similarity, word) at or above `cutoff`; ties go to the greatest word.

        The number of shared characters gives an upper bound on similarity. Candidates are compared
        in descending order of that bound, stopping once none can reach the best score so far.
        """
        if not value:
            return (1.0, "") if "" in self._words else (None, None)
        postings = [
            self._holders[key]
            for key in _number_letter_occurrences(value)
            if key in self._holders
        ]
        if not postings:
            return None, None
        shared_counts = np.bincount(
            np.concatenate(postings), minlength=len(self._words)
        )
        upper_bounds = 2.0 * shared_counts / (self._lengths + len(value))
        candidates = np.flatnonzero(upper_bounds >= cutoff)

        best = None
        matcher = SequenceMatcher(b=value, autojunk=False)
        for index in candidates[np.argsort(-upper_bounds[candidates])]:
            if best and upper_bounds[index] < best[0]:
                break
            matcher.set_seq1(self._words[index])
            match = (matcher.ratio(), self._words[index])
            if match[0] >= cutoff and (best is None or match > best):
                best = match
        return best or (None, None)


def _number_letter_occurrences(word: str) -> list[tuple[str, int]]:
    """Return ("e", 0), ("e", 1), ... for each character, so that repeats count separately."""
    return [
        (char, occurrence)
        for char, count in Counter(word).items()
        for occurrence in range(count)
    ]
