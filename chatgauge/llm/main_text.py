"""Main content extraction from HTML using composite text density.

Article content has many characters per tag and little link text. The main container is the one with
the highest sum of child densities. The minimum density on the path from it to the body is the
threshold: siblings that meet it are included in the article, and nested link blocks below it are
removed (Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011).

Density alone cannot distinguish comments or cookie notices from prose, so boilerplate detected from
markup, text labels or a comment thread layout is weighted as link text. Extraction requires no
shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from chatgauge.llm.batches import map_texts
from chatgauge.llm.dom import CONTAINERS, HEADINGS, TEXT_BLOCKS, Element, Page

# Density sum multiplier, applied once for article markup and again for a headline.
_MARKUP_WEIGHT = 4
# Link text ratios above which an element is a link block. The second is for low-density elements.
_LINK_SHARE, _SPARSE_LINK_SHARE = 2 / 3, 1 / 3
# A container is a side panel if standalone link lines exceed this fraction of its text.
_MENU_SHARE = 0.2
_BOX_TAGS = CONTAINERS - {"td"} | {"dl", "ol", "table", "ul"}
_POSTS = ("article", "div", "li")
_THREAD_SHARE = 0.8
_SELF_CONTAINED = ("article", "body", "main", "td")
# Labels that introduce an ad or a section after the article, and the block tags they appear in.
_LABEL = re.compile(
    r"(?:(?P<advert>advertisement|sponsored(?: content| links)?)|leave a (?:comment|reply)"
    r"|(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)
_LABEL_BLOCKS = HEADINGS - {"h1"} | {"div", "p", "section"}
_ADVERT_CHARS = 300


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, discounted by the proportion of link characters and link tags.

    The logarithm base is at least e, so the result is also defined for pages without links.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    base = math.log(link_weight + math.exp(math.e))
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _is_thread(
    element: Element, char_counts: dict[Element, int], with_link_line: set[Element]
) -> bool:
    """Check whether an element is mostly posts: same-structure children, each with a link line."""
    if len(element.children) < 2:
        return False
    counts, lengths = Counter(), Counter()
    for post in element.children:
        if post in with_link_line and any(
            child.block is child for child in post.children
        ):
            signature = post.tag, frozenset(
                (child.tag, child.classes) for child in post.children
            )
            counts[signature] += post.tag in _POSTS and signature[1] != {("div", "")}
            lengths[signature] += char_counts[post]
    threshold = _THREAD_SHARE * char_counts[element]
    return any(
        count > 1 and lengths[signature] > threshold
        for signature, count in counts.items()
    )


def _find_labelled_boilerplate(
    page: Page, char_counts: dict[Element, int], protected: set[Element]
) -> Iterator[Element]:
    """Yield labels such as "Advertisement" or "12 comments" and the blocks that start with them."""
    for _, element, text in page.runs:
        block, line = element.block, text.strip()
        label = (
            block.tag in _LABEL_BLOCKS
            and block.line_chars == len(line)
            and _LABEL.fullmatch(line)
        )
        if not label:
            continue
        while block.parent and char_counts[block] == len(line):
            yield block
            block = block.parent
        is_too_long = label["advert"] and char_counts[block] > _ADVERT_CHARS
        if block.opening is element and block not in protected and not is_too_long:
            yield block


def _find_headlines(page: Page) -> set[Element]:
    """Return all `h1` elements, or else the first heading whose parent has an article-like name."""
    headings = [element for element in page.elements if element.tag in HEADINGS]
    article_headings = [
        heading for heading in headings if heading.parent.has_article_name
    ]
    return set(
        [heading for heading in headings if heading.tag == "h1"] or article_headings[:1]
    )


def _remove_boilerplate(page: Page) -> list[Element]:
    """Flag boilerplate in place and return the candidate content elements in document order.

    Forms, comment threads and elements with a boilerplate name or label are flagged unless they
    wrap the page's main content.
    """
    char_counts = {element: element.own_chars for element in page.elements}
    with_main = {element for element in page.elements if element.is_main}
    with_headline = _find_headlines(page)
    with_link_line = {element for element in page.elements if element.is_link_line}
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
        for element_set in (with_main, with_headline, with_link_line):
            if element in element_set:
                element_set.add(element.parent)

    half_page = char_counts[page.elements[0]] / 2
    labelled = set(
        _find_labelled_boilerplate(page, char_counts, with_main | with_headline)
    )
    for element in page.elements[1:]:
        is_wrapper = (
            element in with_main
            or element in with_headline
            and char_counts[element] > half_page
        )
        may_be_thread = element not in with_headline and element.tag != "article"
        is_thread = may_be_thread and _is_thread(element, char_counts, with_link_line)
        is_suspect = element.is_suspect or is_thread or element in labelled
        element.is_furniture |= (
            element.parent.is_furniture or is_suspect and not is_wrapper
        )
    return [
        element
        for element in page.elements
        if not (element.is_furniture or element.is_unseen)
    ]


def _compute_densities(page: Page, elements: list[Element]) -> None:
    """Set each element's density and child density sum, counting its direct text as one child."""
    for element in reversed(elements):
        element.chars += element.own_chars
        element.link_chars += element.own_chars * element.is_link
        element.menu_chars += element.line_link_chars * element.is_link_line
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.menu_chars += element.menu_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + element.is_link

    # Count boilerplate as links in the body's totals.
    body = elements[0]
    boilerplate = [
        element.own_chars for element in page.elements if element.is_furniture
    ]
    body.chars, body.link_chars = body.chars + sum(boilerplate), body.link_chars + sum(
        boilerplate
    )
    body.tags, body.link_tags = body.tags + len(boilerplate), body.link_tags + len(
        boilerplate
    )
    link_ratio = body.link_chars / max(body.chars, 1)

    for element in reversed(elements):
        counts = (element.chars, element.link_chars, element.tags, element.link_tags)
        element.density = composite_density(*counts, link_ratio)
        chars = element.own_chars
        element.density_sum += composite_density(
            chars, chars * element.is_link, 0, 0, link_ratio
        )
        if element.parent:
            # Treat emphasis, lists and quotations as part of the surrounding text.
            is_container = element.tag in CONTAINERS
            element.parent.density_sum += (
                element.density if is_container else element.density_sum
            )


def _has_prose(element: Element) -> bool:
    """Check whether a non-root element has direct text or a non-empty paragraph child."""
    has_paragraph = any(child.tag == "p" and child.chars for child in element.children)
    return element.parent is not None and (has_paragraph or element.own_chars > 0)


def _find_main_container(elements: list[Element]) -> Element:
    """Return the container with the highest weighted density sum."""
    headlines = [
        element for element in elements if element.tag == "h1" and element.chars
    ]
    headline_parents = {
        headline.parent for headline in headlines if _has_prose(headline.parent)
    }
    headline_articles = {headline.article for headline in headlines} - {None}

    def score_container(element: Element) -> float:
        has_article_markup = element.in_main or element.article is not None
        has_headline = (
            element in headline_parents or element.article in headline_articles
        )
        return element.density_sum * _MARKUP_WEIGHT ** (
            has_article_markup + has_headline
        )

    return max(
        (node for node in reversed(elements) if node.tag in CONTAINERS),
        key=score_container,
    )


def _compute_density_threshold(container: Element) -> float:
    threshold, node = container.density, container
    while node := node.parent:
        threshold = min(threshold, node.density)
    return threshold


def _wraps_paragraph(element: Element) -> bool:
    return (
        sum(child.block is child for child in element.children) <= 1
        and not element.menu_chars
    )


def _opens_with_heading(element: Element) -> bool:
    return element.opening is not None and element.opening.block.tag in HEADINGS


def _wraps_heading(element: Element) -> bool:
    return _opens_with_heading(element) and element.opening.block.chars == element.chars


def _collect_article_elements(container: Element, threshold: float) -> list[Element]:
    """Return the main container, its similar high-density siblings and the preceding headings."""
    container = container.article or container
    while (
        container.tag not in _SELF_CONTAINED
        and container.parent.chars == container.chars
    ):
        container = container.parent
    if not container.parent:
        return [container]

    def continues_article(sibling: Element) -> bool:
        return (
            sibling is container
            or container.tag not in _SELF_CONTAINED
            and sibling.density >= threshold
        )

    # Divs without a class count as similar only if each wraps a single paragraph.
    is_plain_div = (container.tag, container.classes) == ("div", "")
    is_paragraph = _wraps_paragraph(container)

    def is_similar(sibling: Element) -> bool:
        is_comparable = not is_plain_div or is_paragraph and _wraps_paragraph(sibling)
        return (sibling.tag, sibling.classes) == (
            container.tag,
            container.classes,
        ) and is_comparable

    # If the main container starts with a heading, a separately wrapped one is the site title.
    def is_article_heading(sibling: Element) -> bool:
        is_wrapped_heading = _wraps_heading(sibling) and not _opens_with_heading(
            container
        )
        return sibling.tag in HEADINGS or sibling.tag == "header" or is_wrapped_heading

    candidates = [
        node
        for node in container.parent.children
        if node is container
        or node.tag in TEXT_BLOCKS
        or is_similar(node)
        or is_article_heading(node)
    ]
    content_idx = [
        i for i, sibling in enumerate(candidates) if continues_article(sibling)
    ]
    first = content_idx[0]
    while first and is_article_heading(candidates[first - 1]):
        first -= 1
    last = max(
        i
        for i in content_idx
        if candidates[i] is container or not is_article_heading(candidates[i])
    )
    return candidates[first : last + 1]


def _is_box_of_links(element: Element, threshold: float) -> bool:
    max_link_ratio = _SPARSE_LINK_SHARE if element.density < threshold else _LINK_SHARE
    return (
        element.tag in _BOX_TAGS and element.link_chars > max_link_ratio * element.chars
    )


def _is_row_of_links(element: Element) -> bool:
    """Check whether a paragraph is just multiple links and separators, such as breadcrumbs."""
    if element.tag != "p" or not element.link_chars:
        return False
    n_links = sum(child.is_link for child in element.children)
    return n_links > 1 and element.chars - element.link_chars < n_links


def _is_side_panel(element: Element, main_container: Element) -> bool:
    """Check whether a container is menu-heavy and small relative to the main container."""
    is_small = (
        2 * (element.chars - element.link_chars)
        < main_container.chars - main_container.link_chars
    )
    has_menu = element.menu_chars > _MENU_SHARE * element.chars
    return element.tag in CONTAINERS - {"td"} and is_small and has_menu


def main_text(html: str) -> str:
    """Extract a page's article as whitespace-normalized text blocks separated by blank lines."""
    page = Page(html)
    elements = _remove_boilerplate(page)
    _compute_densities(page, elements)
    container = _find_main_container(elements)
    threshold = _compute_density_threshold(container)
    article_roots = set(_collect_article_elements(container, threshold))
    selected = set()
    for element in elements:
        in_article = element in article_roots or element.parent in selected
        is_link_block = element.parent and _is_box_of_links(element, threshold)
        if in_article and not (
            is_link_block
            or _is_row_of_links(element)
            or _is_side_panel(element, container)
        ):
            selected.add(element)
    runs = (run for run in page.runs if run[1] in selected)
    blocks = (
        "".join(run[2] for run in block) for _, block in groupby(runs, itemgetter(0))
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column by applying `main_text` to each row's full `html`.

    The text is empty for null or boilerplate-only pages. Character references are decoded, and
    malformed markup is parsed on a best-effort basis. Density ties resolve to the last container.
    Rows are processed independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts("html", extract_batch, "STRING"))
