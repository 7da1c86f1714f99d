"""Parse possibly malformed HTML into a well-nested tree of block elements and text runs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_LABEL = "#text"
ROOT_LABEL = "#page"
MAX_DEPTH = 64

# Block elements, void elements, and the open elements that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Inline elements with non-prose content, and class/id/role keywords that indicate boilerplate.
IGNORED_TAGS = frozenset("audio button canvas object select svg video".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies dialog discussion disqus foot footer gdpr header hidden masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup recommended related replies
    reply respond search share sharing side sidebar signup social subscribe toolbar topbar
    widget""".split()
)
# Name prefixes that describe an element's topic or context, and section or table heading tags.
DESCRIPTIVE_PREFIXES = (
    "category-",
    "tag-",
    "topic-",
    "has-",
    "with-",
    "without-",
    "no-",
)
HEADING_TAGS = frozenset("caption dt h1 h2 h3 h4 h5 h6 th thead tr".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?![^>]*+(?<=/)>)"
    r".*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Node:
    """A text run, or a block element labelled with its tag and class/id/role keywords."""

    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, skipping scripts, styles and comments and implying end tags."""
    builder, position = _TreeBuilder(), 0
    for token in _MARKUP.finditer(html):
        builder.text(html[position : token.start()])
        position = token.end()
        if token["end"]:
            builder.close(token["tag"].lower())
        elif token["tag"]:
            builder.open(token["tag"].lower(), token["attributes"])
    builder.text(html[position:])
    builder.end_run()
    return builder.root


def _extract_name_words(tag: str, attributes: str) -> list[str]:
    """Extract the alphabetic words of an element's class, id and role, plus `hidden` if hidden.

    Body attributes and heading ids are skipped: they describe the page's topic, not its layout.
    """
    words = []
    for name, value in _ATTRIBUTE.findall(attributes if tag != "body" else ""):
        name = name.lower()
        if name in ("class", "role") or name == "id" and not tag[-1].isdigit():
            layout_names = (
                n
                for n in value.strip("\"'").split()
                if not n.startswith(DESCRIPTIVE_PREFIXES)
            )
            words += map(str.lower, _NAME_PART.findall(" ".join(layout_names)))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            words.append("hidden")
    return [word for word in words if word != "header" or tag not in HEADING_TAGS]


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node(ROOT_LABEL)
        self._stack = [(ROOT_LABEL, self.root)]
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Text is skipped until these inline tags, or the enclosing block at this depth, are closed.
        self._muted: list[str] = []
        self._muted_depth = 0

    def text(self, raw: str) -> None:
        if raw and not self._muted:
            self._run.append(unescape(raw))
            self._link_chars += len(self._run[-1]) * self._in_link

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add(Node(TEXT_LABEL, [], text, min(self._link_chars, len(text))))
        self._run, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_run()
        elif (
            tag in VOID_TAGS
            or tag == "html"
            or f" {attributes}".endswith(("'/", '"/', " /"))
        ):
            return
        elif self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif tag in IGNORED_TAGS or self._is_named_furniture(tag, attributes):
            self._muted, self._muted_depth = [tag], len(self._stack)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in self._muted:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_run()
            self._in_link = False
            while self._open[tag] and self._pop() != tag:
                pass

    def _is_named_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's attributes mark it as boilerplate.

        Inside `<pre>`, classes such as `comment` are only syntax highlighting. A link that
        continues a sentence is kept unless it is hidden or an advert.
        """
        matched_words = BOILERPLATE_WORDS.intersection(
            _extract_name_words(tag, attributes)
        )
        if matched_words and tag == "a" and any(map(str.strip, reversed(self._run))):
            matched_words &= ADVERT_WORDS | {"hidden"}
        return bool(matched_words) and not self._open["pre"]

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_run()
        while self._stack[-1][0] == "p" or self._stack[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        node = self._stack[-1][1]
        if len(self._stack) < MAX_DEPTH:
            node = Node(" ".join([tag, *_extract_name_words(tag, attributes)]))
            self._add(node)
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _add(self, node: Node) -> None:
        """Append to the current element, labelling an unnamed container by its first child."""
        parent = self._stack[-1][1]
        if parent.label in ("div", "section", "td"):
            parent.label += f" >{node.label.split()[0]}"
        parent.children.append(node)

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        if len(self._stack) < self._muted_depth:
            self._muted = []
        return tag
