"""Identify the wrapper slots that contain the article and extract their text from a page."""

from __future__ import annotations

from collections.abc import Iterator

from purser.llm.html_tokens import BOILERPLATE_WORDS, ROOT_LABEL, TEXT_LABEL, Node
from purser.llm.wrappers import Term

# Tags that mark boilerplate, and layout containers that may hold the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)

MIN_CONSTANT_MATCHES = 3
CONSTANT_WEIGHT = 0.05
LANDMARK_WEIGHT = 6
CORE_DOMINANCE_RATIO = 1.5
LINK_DENSITY_THRESHOLD = 0.8


class Slot:
    """A wrapper term with content statistics aggregated over the wrapper's pages.

    `prose` scores the text outside links and boilerplate, down-weighting template text (identical
    on all pages) and repeated containers. `headline` is true if the term contains an `h1`,
    `landmark` if it contains an `article` or `main`, and `furniture` if it is boilerplate.
    """

    def __init__(self, term: Term, template_discount: float | None = None) -> None:
        # The amount by which template text reduces the prose score of an average page.
        if template_discount is None:
            template_discount = (
                term.page_chars - _subtree_prose_score(term)
            ) / term.seen
        self.term = term
        self.tag, *names = term.label.split()
        self.children = {
            label: Slot(child, template_discount)
            for label, child in term.children.items()
        }
        content_slots = [
            child for child in self.children.values() if not child.furniture
        ]
        self.prose = _own_prose_score(term) + sum(
            child._prose_within(term) for child in content_slots
        )
        self.title_prose = (
            self.prose
            if self.tag == "h1"
            else sum(c.title_prose for c in content_slots)
        )
        self.chars = term.chars + sum(child.chars for child in content_slots)
        self.link_chars = term.link_chars + sum(
            child.link_chars for child in content_slots
        )
        self.varies = (
            self.tag == TEXT_LABEL
            and not _is_template(term)
            or any(c.varies for c in content_slots)
        )
        self.headline = self.tag == "h1" or any(
            child.headline for child in content_slots
        )
        self.landmark = self.tag in ("article", "main") or any(
            child.landmark for child in content_slots
        )
        self.is_header = "header" in (self.tag, *names)
        has_boilerplate_label = (
            self.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(names)
        )
        # Forms and elements with names such as "sidebar-left" sometimes wrap the whole article.
        has_title_and_body = self.headline and self.prose > self.title_prose
        contains_article = has_title_and_body or self.tag == "form" and self.landmark
        page_prose = term.page_chars / term.seen - template_discount
        wraps_article = (
            contains_article and 2 * _subtree_prose_score(term) / term.seen > page_prose
        )
        self.furniture = has_boilerplate_label and not wraps_article

    def article(self, node: Node) -> Iterator[str]:
        """Yield the article's text blocks, descending into the main content and keeping titles."""
        child_slots = self._parts(node)
        core = self._core(child_slots)
        if core is None:
            yield from self._blocks(node, self.tag not in (ROOT_LABEL, "body"))
            return
        has_headline_or_landmark = (
            self.children[core.label].headline or self.children[core.label].landmark
        )
        for child, slot in child_slots:
            if child is core:
                yield from slot.article(child)
            elif not (has_headline_or_landmark or slot.furniture) and slot.varies:
                yield from slot._headlines(child)

    def _parts(self, node: Node) -> list[tuple[Node, Slot]]:
        return [(child, self.children[child.label]) for child in node.children]

    def _prose_within(self, parent: Term) -> float:
        """Return the prose score, damped for repeated containers (often comments or teasers)."""
        repeats = self.term.seen / parent.seen if self.tag in ("div", "article") else 1
        return self.prose / max(1, repeats) ** 0.5

    def _weight(self) -> float:
        """Return the average non-title prose score, boosted for a headline and for a landmark."""
        body_score = (self.prose - self.title_prose) / self.term.seen
        return (1 + body_score) * LANDMARK_WEIGHT ** (self.headline + self.landmark)

    def _core(self, child_slots: list[tuple[Node, Slot]]) -> Node | None:
        """Return the dominant layout child, or None if the article is at the current level."""
        child_slots = [
            (child, slot) for child, slot in child_slots if not slot.furniture
        ]
        if self.tag == "article" or not child_slots:
            return None
        core, best = max(child_slots, key=lambda pair: pair[1]._weight())
        siblings = [slot for child, slot in child_slots if child is not core]
        has_sibling_prose = any(
            slot.tag in ("p", "h1") and slot.varies for slot in siblings
        )
        if best.tag not in LAYOUT_TAGS or best in siblings:
            return None
        if has_sibling_prose and not (best.headline or best.landmark):
            return None
        if (
            best.headline
            and best.landmark
            and not any(slot.headline for slot in siblings)
        ):
            return core
        is_dominant = all(
            best._weight() >= CORE_DOMINANCE_RATIO * slot._weight() for slot in siblings
        )
        return core if is_dominant else None

    def _blocks(self, node: Node, keep_titles: bool) -> Iterator[str]:
        """Yield text blocks, skipping boilerplate, link lists and static containers."""
        if node.text:
            yield node.text
        for child, slot in self._parts(node):
            is_container = slot.tag in ("div", "section") and not slot.headline
            may_be_link_list = is_container or slot.tag in ("ul", "ol")
            if slot.furniture:
                yield from (
                    slot._headlines(child) if keep_titles and slot.is_header else ()
                )
            elif may_be_link_list and slot._is_link_list(child):
                continue
            elif not (is_container and self.varies and not slot.varies):
                yield from slot._blocks(child, keep_titles)

    def _is_link_list(self, node: Node) -> bool:
        """Check whether the slot is mostly links. A `ul` or `ol` must also be so on this page."""
        if self.link_chars <= LINK_DENSITY_THRESHOLD * self.chars:
            return False
        runs = list(self._runs(node))
        is_link_dense = sum(
            run.link_chars for run in runs
        ) > LINK_DENSITY_THRESHOLD * sum(len(r.text) for r in runs)
        return is_link_dense or self.tag not in ("ul", "ol")

    def _runs(self, node: Node) -> Iterator[Node]:
        if node.text:
            yield node
        for child, slot in self._parts(node):
            if not slot.furniture:
                yield from slot._runs(child)

    def _headlines(self, node: Node) -> Iterator[str]:
        if self.tag == "h1":
            yield from self._blocks(node, False)
        elif self.headline:
            for child, slot in self._parts(node):
                yield from slot._headlines(child)


def _is_template(term: Term) -> bool:
    return term.constant is not None and term.seen >= MIN_CONSTANT_MATCHES


def _own_prose_score(term: Term) -> float:
    return (term.chars - term.link_chars) * (
        CONSTANT_WEIGHT if _is_template(term) else 1
    )


def _subtree_prose_score(term: Term) -> float:
    return _own_prose_score(term) + sum(
        map(_subtree_prose_score, term.children.values())
    )
