"""Extracts a page's main text by composite text density (Sun, Song and Liao, 2011).

Each visible element is assigned a density: its characters per tag, scaled up for few links and down for many. The
core content element is the one, anywhere in the page, with the largest sum of child densities. The minimum density on
the path from that element to the body is the threshold for including more content along the path and for removing
link-heavy containers within it.

Density alone cannot distinguish an article from a longer comment section, so the sums are weighted by markup hints.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from carbonmix.llm.dom import CONTAINERS, HEADINGS, TEXT_BLOCKS, Element, Page

# Lower bound on the page's link ratio: with almost no links, the formula no longer rewards long text.
_LEAST_LINK_SHARE = 0.1
_LINK_BOXES = CONTAINERS | {"ul", "ol"}
_NEVER_AROUND_ARTICLE = frozenset(
    {"aside", "dialog", "footer", "header", "menu", "nav"}
)
_ARTICLE_TAGS = ("article", "main")

# Score multipliers: a penalty for suspected boilerplate, and a bonus for blocks marked up as an article.
_DOUBT = 0.1
_DECLARED_BONUS = 8
# Suspected boilerplate inside the article is kept as prose if it reaches this fraction of the article's density.
_PROSE_SHARE = 0.25


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id` and `url` (unvalidated), its `extract_main_text` result as `text`, and `n_chars`."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                (extract_main_text(html.as_py() or "") for html in batch["html"]),
                batch["html"].type,
            )
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.select(col("page_id").cast("long"), "url", "html")
    extracted_df = input_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Return the article's blocks in document order, separated by blank lines, or "" if the page has no content.

    Character references are decoded and whitespace within a block is collapsed to one space. Scripts, styles, hidden
    elements and anything marked up as a menu, header, footer, sidebar, notice, advert, form or comment are excluded.
    If density sums tie, the first element is chosen as the core. There is no limit on page length or nesting depth.
    """
    page = Page(html)
    content = _select_content_elements(compute_subtree_stats(page.elements))
    blocks = groupby(
        (piece for piece in page.pieces if piece[1] in content),
        key=lambda piece: piece[0],
    )
    texts = (
        " ".join("".join(text for _, _, text in pieces).split()) for _, pieces in blocks
    )
    return "\n\n".join(filter(None, texts))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by the log of the ratios of all text to link text and all tags to link tags."""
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
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


@dataclass
class SubtreeStats:
    """Counts and densities for an element's subtree. `has_title` and `has_heading` ignore boilerplate descendants."""

    chars: int
    link_chars: int
    has_title: bool
    has_heading: bool
    in_article: bool
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def compute_subtree_stats(elements: list[Element]) -> dict[Element, SubtreeStats]:
    """Compute the counts and densities of all visible elements, in document order."""
    stats: dict[Element, SubtreeStats] = {}
    for element in (element for element in elements if not element.is_unseen):
        in_article = (
            element.tag in _ARTICLE_TAGS
            or bool(element.parent)
            and stats[element.parent].in_article
        )
        chars = element.own_chars
        is_title = element.tag == "h1"
        is_heading = element.tag in HEADINGS
        stats[element] = SubtreeStats(
            chars, chars * element.in_link, is_title, is_heading, in_article
        )
    chars, link_chars = (
        sum(getattr(node, name) for node in stats.values())
        for name in ("chars", "link_chars")
    )
    link_ratio = max(link_chars / max(chars, 1), _LEAST_LINK_SHARE)

    for element, node in reversed(stats.items()):
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        # Treat an element's direct text as an additional child.
        node.density_sum += composite_density(
            element.own_chars, 1, element.own_chars * element.in_link, 0, link_ratio
        )
        if parent := stats.get(element.parent):
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (element.tag == "a")
            parent.density_sum += _weight(element) * node.density
            parent.has_title |= node.has_title and not element.is_furniture
            parent.has_heading |= node.has_heading and not element.is_furniture
    return stats


def find_densest_element(stats: dict[Element, SubtreeStats]) -> Element | None:
    """Return the element with the largest weighted density sum, or None if every score is zero."""
    weights, scores = {None: 1.0}, {}
    for element, node in stats.items():
        weights[element] = weights[element.parent] * (
            _DOUBT if _may_wrap_article(element, node) else _weight(element)
        )
        densities = [
            _weight(c) * stats[c].density
            for c in element.children
            if c in stats and c.tag not in HEADINGS
        ]
        has_article_markup = node.in_article or any(
            child.tag == "h1" for child in element.children
        )
        # A single block gets no bonus, as it may be only the lead paragraph.
        bonus = (
            has_article_markup
            * _DECLARED_BONUS
            * (sum(densities) - max(densities, default=0))
        )
        scores[element] = weights[element] * (node.density_sum + bonus)
    best = max(scores, key=scores.get)
    return best if scores[best] else None


def _weight(element: Element) -> float:
    return 0 if element.is_furniture else _DOUBT if element.is_suspect else 1


def _may_wrap_article(element: Element, own: SubtreeStats) -> bool:
    """Check whether an element classified as boilerplate may contain the article.

    Some sites wrap the whole page in a form, or in a container named after its sidebar.
    """
    has_headline = own.has_title or element.tag == "form" and own.has_heading
    contains_article = has_headline or any(
        child.tag == "main" for child in element.children
    )
    return (
        element.is_furniture
        and contains_article
        and element.tag not in _NEVER_AROUND_ARTICLE
    )


def _select_content_elements(stats: dict[Element, SubtreeStats]) -> set[Element]:
    if not (densest := find_densest_element(stats)):
        return set()
    path = densest.path_to_body()
    threshold = min(stats[element].density for element in path)
    path_elements = set(path)
    # The densest subtree may be just a list, table or section, so expand to the ancestor that contains the title.
    core = next(element for element in path if element.tag in CONTAINERS)
    titled_containers = (
        element
        for element in path
        if stats[element].has_title and element.tag in CONTAINERS
    )
    root = next(
        (element for element in path if element.tag == "article"), None
    ) or next(titled_containers, path[-1])
    core_ancestors = set(path[path.index(core) + 1 :])

    def is_content(element: Element, own: SubtreeStats) -> bool:
        is_sibling = element.parent in core_ancestors and not own.in_article
        if element.is_furniture or element.is_suspect:
            return (
                not element.is_furniture
                and not is_sibling
                and own.density >= _PROSE_SHARE * stats[root].density
            )
        is_link_heavy = element.tag in _LINK_BOXES and 2 * own.link_chars > own.chars
        is_nested_text_block = (
            element.tag in TEXT_BLOCKS and element.parent.tag != "body"
        )
        must_meet_threshold = (
            is_link_heavy or is_sibling and not (own.has_title or is_nested_text_block)
        )
        return own.density >= threshold or not must_meet_threshold

    content = (
        {root}
        if stats[root].has_title
        else {root, *_find_titles_before(root, stats)[-1:]}
    )
    for element, node in stats.items():
        if element.parent in content and (
            element in path_elements or is_content(element, node)
        ):
            content.add(element)
    return content


def _find_titles_before(
    end: Element, stats: dict[Element, SubtreeStats]
) -> list[Element]:
    non_boilerplate = {None: None}
    for element in takewhile(lambda element: element is not end, stats):
        if element.parent in non_boilerplate and not element.is_furniture:
            non_boilerplate[element] = None
    return [element for element in non_boilerplate if element and element.tag == "h1"]
