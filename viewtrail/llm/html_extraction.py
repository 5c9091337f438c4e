"""Main text extraction from web pages using composite text density.

Content has many characters per tag and little link text, and each element gets a density score on that basis. The
element with the highest sum of child densities contains the article, and the lowest density on its path to the body
is the boilerplate threshold. (Sun, Song and Liao, "DOM based content extraction via text density", 2011.)

Density cannot distinguish notices or reader comments from article paragraphs, so elements that the markup labels
as boilerplate are excluded first.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtrail.llm.batches import with_arrow_columns
from viewtrail.llm.html_tree import BLOCK_TAGS, Page, parse

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer form masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Words after these qualifiers, as in "has-comments" or "no-sidebar", do not describe the element itself.
_QUALIFIERS = frozenset("has no with without".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that can be part of an article but never its root container.
_CONTENT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Unlabelled comments must be this many times denser than the text under the headline to be selected as the article.
_HEADLINE_WEIGHT = 4
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text` by applying `main_text` to each `html` document, replacing any existing `text` column.

    Markup that is null, empty or has no content yields an empty string. Rows are processed independently without a
    shuffle. Duplicates are preserved, empty input gives empty output, and other columns pass through.
    """

    def extract_batch(batch) -> list[list[str]]:
        return [[main_text(markup or "") for markup in batch["text"].to_pylist()]]

    return with_arrow_columns(pages, extract_batch, "text string", text=col("html"))


def main_text(markup: str) -> str:
    """Return the article's single-spaced blocks in page order, one per line. Density ties go to the first subtree."""
    page = parse(markup)
    is_boilerplate = _flag_boilerplate(page)
    is_content = _select_content(
        page, is_boilerplate, Densities.of(page, is_boilerplate)
    )
    blocks: list[list[str]] = [[]]
    for element, text in page.runs:
        if text is None:
            blocks.append([])
        elif is_content[element]:
            blocks[-1].append(text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )


def _propagate_flags(page: Page, flags: Iterable[bool]) -> list[bool]:
    """Propagate flags from each element to all of its descendants."""
    flags = list(flags)
    for element, parent in enumerate(page.parents):
        flags[element] = flags[element] or flags[parent]
    return flags


def _subtree_totals(page: Page, values: Iterable[int]) -> list[int]:
    totals = list(values)
    for element in range(len(totals) - 1, 0, -1):
        totals[page.parents[element]] += totals[element]
    return totals


def _class_and_id_words(attributes: dict[str, str]) -> Iterator[str]:
    """Yield the lowercase words in each class name and id, up to that name's first qualifier."""
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        yield from takewhile(
            lambda word: word not in _QUALIFIERS,
            map(str.lower, _NAME_WORD.findall(name)),
        )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements that are hidden or labelled as boilerplate (menus, ads, comments, etc.), and their descendants."""
    in_article = _propagate_flags(
        page, (tag in ("article", "main") for tag in page.tags)
    )
    headlines = _subtree_totals(page, (tag in ("h1", "main") for tag in page.tags))
    headings = _subtree_totals(page, (tag in _HEADING_TAGS for tag in page.tags))
    paragraphs = _subtree_totals(page, (tag == "p" for tag in page.tags))
    links = _subtree_totals(page, (tag == "a" for tag in page.tags))

    def is_boilerplate(element: int) -> bool:
        tag = page.tags[element]
        attributes = page.attributes[element]
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            # An unclosed boilerplate tag wraps the rest of the page, which may include the article.
            return not (headlines[element] and 2 * paragraphs[element] > paragraphs[0])
        # A wrapper such as <form> or <div class="sidebar-layout"> may contain the article.
        wraps_all_content = (
            0 < headings[element] == headings[0]
            and 1 < paragraphs[element] == paragraphs[0]
        )
        if (headlines[element] and paragraphs[element]) or (
            tag == "form" and wraps_all_content
        ):
            return False
        names = {tag, *_class_and_id_words(attributes)}
        is_article_header = in_article[element] or (
            headlines[element] and not links[element]
        )
        return not names.isdisjoint(_BOILERPLATE_NAMES) or (
            "header" in names and not is_article_header
        )

    return _propagate_flags(page, map(is_boilerplate, range(len(page.tags))))


@dataclass(frozen=True)
class Densities:
    """Per-element statistics: subtree character count, link character count, density and sum of child densities."""

    chars: list[int]
    link_chars: list[int]
    density: list[float]
    density_sum: list[float]

    @classmethod
    def of(cls, page: Page, is_boilerplate: list[bool]) -> Densities:
        is_link = [
            tag == "a" and "href" in attributes
            for tag, attributes in zip(page.tags, page.attributes)
        ]
        in_link = _propagate_flags(page, is_link)
        direct_chars = [0] * len(page.tags)
        for element, text in page.runs:
            if text and not is_boilerplate[element]:
                direct_chars[element] += len(text.strip())
        chars = _subtree_totals(page, direct_chars)
        link_chars = _subtree_totals(
            page, (count * linked for count, linked in zip(direct_chars, in_link))
        )
        tags = _subtree_totals(
            page, (not boilerplate for boilerplate in is_boilerplate)
        )
        links = _subtree_totals(
            page,
            (
                link and not boilerplate
                for link, boilerplate in zip(is_link, is_boilerplate)
            ),
        )

        link_ratio = max(link_chars[0], 1) / max(chars[0], 1)
        density = [
            composite_density(*counts, link_ratio)
            for counts in zip(chars, (n - 1 for n in tags), link_chars, links)
        ]
        # Text directly inside an element counts as an additional child.
        density_sum = [
            composite_density(count, 0, count * linked, 0, link_ratio)
            for count, linked in zip(direct_chars, in_link)
        ]
        for element in range(1, len(density)):
            density_sum[page.parents[element]] += density[element]
        return cls(chars, link_chars, density, density_sum)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted by link sparsity relative to the page. Zero divisors are treated as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(max(chars / max(link_chars, 1) * tags / max(links, 1), 1), base)
    )


def _flag_lead_paragraph_containers(page: Page, stats: Densities) -> list[bool]:
    """Flag the parent of the first paragraph after each top-level heading."""
    has_lead = [False] * len(page.tags)
    after_headline = False
    for element, tag in enumerate(page.tags):
        if stats.chars[element] > stats.link_chars[element] and tag in ("h1", "p"):
            has_lead[page.parents[element]] |= after_headline and tag == "p"
            after_headline = tag == "h1"
    return has_lead


def _select_content(
    page: Page, is_boilerplate: list[bool], stats: Densities
) -> list[bool]:
    """Flag the elements in the subtree with the highest density sum, or in sibling sections of the same article."""
    tags, density = page.tags, stats.density
    in_content_tag = _propagate_flags(page, (tag in _CONTENT_TAGS for tag in tags))
    has_lead = _flag_lead_paragraph_containers(page, stats)
    scores = [
        total * (_HEADLINE_WEIGHT if boosted else 1)
        for total, boosted in zip(stats.density_sum, has_lead)
    ]
    path = page.path(scores.index(max(scores)))
    containers = [
        element
        for element in path
        if element == 0 or (tags[element] in BLOCK_TAGS and not in_content_tag[element])
    ]
    root = next(
        (element for element in path if tags[element] == "article"), containers[0]
    )
    threshold = min(density[element] for element in path)

    def is_article_sibling(element: int) -> bool:
        """Check for a sibling of the root that is a preceding h1, or has its tag and class and meets the threshold."""
        if page.parents[element] != page.parents[root]:
            return False
        if tags[element] == "h1":
            return element < root
        same_class = page.attributes[element].get("class") == page.attributes[root].get(
            "class"
        )
        is_similar = same_class and tags[element] == tags[root]
        return (
            is_similar
            and density[element] >= threshold
            and (tags[root] != "div" or "class" in page.attributes[root])
        )

    def is_link_list(element: int) -> bool:
        mostly_links = 2 * stats.link_chars[element] > stats.chars[element]
        is_plain_block = (
            tags[element] in BLOCK_TAGS and tags[element] not in _HEADING_TAGS
        )
        return mostly_links and is_plain_block and density[element] < threshold

    selected = _propagate_flags(
        page,
        (
            element == root or is_article_sibling(element)
            for element in range(len(tags))
        ),
    )
    dropped = _propagate_flags(page, map(is_link_list, range(len(tags))))
    return [
        keep and not drop and not boilerplate
        for keep, drop, boilerplate in zip(selected, dropped, is_boilerplate)
    ]
