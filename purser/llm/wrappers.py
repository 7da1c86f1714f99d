"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo 2001).

A wrapper starts as the literal token stream of one page and is aligned with each subsequent page.
A text mismatch becomes a data field, a tag mismatch an optional term, and recurring tags a
repeated group. The expression mirrors the tag nesting and labels are unique within an element,
so matching never backtracks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from purser.llm.html_tokens import TEXT_LABEL, Node


@dataclass
class TermGroup:
    """A single term, or a sequence of terms that occurs one or more times."""

    terms: list[Term]
    repeated: bool = False

    def labels(self) -> list[str]:
        """Return the term labels in order."""
        return [term.label for term in self.terms]

    def made_optional(self) -> TermGroup:
        """Return a copy of the group with every term marked optional."""
        return TermGroup(
            [replace(term, optional=True) for term in self.terms], self.repeated
        )


@dataclass
class Term:
    """A pattern for an element and its content, or for text (a data field if `constant` is None).

    `seen` counts the matches so far, `chars` their own text length, and `link_chars` the part of
    it inside links. `page_chars` sums the non-link text length of the source page of each match.
    """

    label: str
    groups: list[TermGroup]
    optional: bool = False
    constant: str | None = None
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    page_chars: int = 0
    children: dict[str, Term] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        self.children = {
            term.label: term for group in self.groups for term in group.terms
        }
        self._matcher: tuple[dict[str, str], re.Pattern] | None = None

    @classmethod
    def literal(cls, node: Node, page_chars: int | None = None) -> Term:
        """Build the expression for a single page or element, collapsing repeats."""
        page_chars = _count_non_link_chars(node) if page_chars is None else page_chars
        groups = _collapse_repeats(
            [TermGroup([cls.literal(child, page_chars)]) for child in node.children]
        )
        counts = 1, len(node.text), node.link_chars, page_chars
        return cls(node.label, groups, False, node.text, *counts)

    def merged(self, other: Term) -> Term:
        """Return an expression that generalizes both terms, which must have the same label."""
        return Term(
            self.label,
            _collapse_repeats(list(_align(self.groups, other.groups))),
            self.optional or other.optional,
            self.constant if self.constant == other.constant else None,
            self.seen + other.seen,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.page_chars + other.page_chars,
        )

    def matches(self, node: Node) -> bool:
        """Return whether `node` matches the expression, assuming it has this term's label."""
        if self.label == TEXT_LABEL:
            return self.constant in (None, node.text)
        self._matcher = symbols, pattern = self._matcher or self._compile()
        encoded_children = "".join(
            [symbols.get(child.label, "!") for child in node.children]
        )
        return pattern.fullmatch(encoded_children) is not None and all(
            self.children[child.label].matches(child) for child in node.children
        )

    def _compile(self) -> tuple[dict[str, str], re.Pattern]:
        symbols = {label: chr(0x100 + i) for i, label in enumerate(self.children)}
        bodies = (
            "".join(symbols[term.label] + "?+" * term.optional for term in group.terms)
            for group in self.groups
        )
        parts = (
            f"(?:{body})" + "++" * group.repeated
            for body, group in zip(bodies, self.groups)
        )
        return symbols, re.compile("".join(parts))

    def to_lists(self) -> list:
        """Serialize the expression to JSON-compatible nested lists."""
        groups = [
            [[term.to_lists() for term in g.terms], g.repeated] for g in self.groups
        ]
        counts = [self.seen, self.chars, self.link_chars, self.page_chars]
        return [self.label, groups, self.optional, self.constant, *counts]

    @classmethod
    def from_lists(cls, serialized: list) -> Term:
        """Deserialize an expression from the output of `to_lists`."""
        label, groups, *rest = serialized
        return cls(
            label,
            [
                TermGroup([*map(cls.from_lists, ts)], repeated)
                for ts, repeated in groups
            ],
            *rest,
        )

    def __str__(self) -> str:
        if self.label == TEXT_LABEL:
            body = "#TEXT" if self.constant is None else self.constant
        else:
            parts = (
                ("".join(map(str, group.terms)), group.repeated)
                for group in self.groups
            )
            inner = "".join(
                f"({part})+" if repeated else part for part, repeated in parts
            )
            body = f"<{self.label}>{inner}</>"
        return f"({body})?" if self.optional else body


def _count_non_link_chars(node: Node) -> int:
    return (
        len(node.text)
        - node.link_chars
        + sum(map(_count_non_link_chars, node.children))
    )


def _align(
    left: Sequence[TermGroup], right: Sequence[TermGroup]
) -> Iterator[TermGroup]:
    """Align two group sequences, merging the groups that match.

    On a mismatch, the left group is made optional and skipped if a label of the right group is
    still ahead on the left. Otherwise the right group is.
    """
    left_positions = {
        label: pos for pos, group in enumerate(left) for label in group.labels()
    }
    i = j = 0
    while i < len(left) and j < len(right):
        left_group, right_group = left[i], right[j]
        labels = max(left_group.labels(), right_group.labels(), key=len)
        if (left_run := _match_labels(left, i, labels)) and (
            right_run := _match_labels(right, j, labels)
        ):
            term_lists = (
                [term for group in run for term in group.terms]
                for run in (left_run, right_run)
            )
            yield TermGroup(
                list(map(Term.merged, *term_lists)),
                left_group.repeated or right_group.repeated,
            )
            i, j = i + len(left_run), j + len(right_run)
        elif any(left_positions.get(label, -1) >= i for label in right_group.labels()):
            yield left_group.made_optional()
            i += 1
        else:
            yield right_group.made_optional()
            j += 1
    yield from (group.made_optional() for group in (*left[i:], *right[j:]))


def _match_labels(
    groups: Sequence[TermGroup], start: int, labels: list[str]
) -> Sequence[TermGroup]:
    """Return the group or run of single terms at `start` with exactly `labels`; empty if none."""
    if groups[start].labels() == labels:
        return groups[start : start + 1]
    run = groups[start : start + len(labels)]
    return (
        run
        if [group.terms[0].label for group in run if not group.repeated] == labels
        else ()
    )


def _collapse_repeats(groups: list[TermGroup]) -> list[TermGroup]:
    """Replace each span of recurring labels with a single repeated group."""
    if len(groups) < 2:
        return groups
    last_index = {
        label: i for i, group in enumerate(groups) for label in group.labels()
    }
    collapsed, start, end = [], 0, 0
    for i, group in enumerate(groups):
        end = max(end, *(last_index[label] for label in group.labels()))
        if end == i:
            collapsed.append(
                group if start == i else _build_repeated_group(groups[start : i + 1])
            )
            start = i + 1
    return collapsed


def _build_repeated_group(span: list[TermGroup]) -> TermGroup:
    """Build the repeating unit of `span`. All terms are optional unless the repetition is exact."""
    by_label: dict[str, list[Term]] = {}
    for term in (terms := [term for group in span for term in group.terms]):
        by_label.setdefault(term.label, []).append(term)
    unit = TermGroup(
        [reduce(Term.merged, occurrences) for occurrences in by_label.values()],
        repeated=True,
    )
    is_exact_repeat = [term.label for term in terms] == unit.labels() * (
        len(terms) // len(by_label)
    )
    is_flat = len(by_label) == 1 or not any(group.repeated for group in span)
    return unit if is_exact_repeat and is_flat else unit.made_optional()
