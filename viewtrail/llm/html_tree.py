"""Lenient HTML parser that builds a flat tree and tolerates the unclosed, stray and truncated tags common on the web."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# HTML void elements (no content), raw text elements (content is not markup) and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Inline formatting elements, which are often misnested.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
# Optional end tags, as start tag -> (tags it closes, scope boundary tags). An open element is not closed if a
# scope boundary was opened after it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# All visible content goes under a single root, whether or not the page has these tags.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Page:
    """A parsed page, with elements in document order (parents first) and the body as the root at index 0.

    `runs` holds (element, text) pairs in reading order. A text of None marks a block boundary.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[dict[str, str]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, str | None]] = field(default_factory=list)

    def path(self, element: int) -> list[int]:
        """Return the indices of the element and its ancestors up to the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path


class _TreeBuilder:
    """Builds a `Page` from a stack of open elements, indexing their depths by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def text(self, text: str | None) -> None:
        if text and "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self.page.runs.append((self._open[-1], text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            closable_tags, boundary_tags = _IMPLIED_END_TAGS[tag]
            innermost_tag = max(closable_tags, key=lambda name: self._depths[name][-1])
            if all(
                self._depths[innermost_tag][-1] > self._depths[name][-1]
                for name in boundary_tags
            ):
                self.end(innermost_tag)
        if tag in BLOCK_TAGS:
            self.end("p")
        elif tag == "br":
            self.text(" ")
        self.page.tags.append(tag)
        self.page.attributes.append(
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
        )
        self.page.parents.append(self._open[-1])
        if tag not in VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(len(self.page.tags) - 1)

    def end(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. A formatting tag never closes a block."""
        depth = self._depths[tag][-1]
        if depth > (self._block_depths[-1] if tag in _FORMATTING_TAGS else 0):
            while len(self._open) > depth:
                closed_tag = self.page.tags[self._open.pop()]
                self._depths[closed_tag].pop()
                if closed_tag in BLOCK_TAGS:
                    self._block_depths.pop()
        if tag in BLOCK_TAGS:
            self.text(None)


def parse(markup: str) -> Page:
    """Parse an HTML page in linear time and memory, regardless of nesting depth."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            builder.text(markup[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["closing"]:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_ENDS[tag].search(markup, pos).end()
        else:
            builder.start(tag, match["attributes"])
    builder.text(markup[pos:])
    return builder.page
