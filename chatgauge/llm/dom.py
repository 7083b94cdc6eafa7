"""Parse an HTML page into a flat list of elements and flag boilerplate based on its markup."""

import re
from collections import defaultdict
from html.parser import HTMLParser

# HTML tag groups: void elements (no end tag), elements without visible text, and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
# Elements that start a new text block: layout containers and text content elements.
CONTAINERS = frozenset("article body center div form main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure header hgroup hr li ol "
    "p pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCKS = CONTAINERS | TEXT_BLOCKS | _BOILERPLATE_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/ID keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|adsense|advert\w*|alert|aside|banner|breadcrumbs?|comments?|consent|cookies?"
    r"|copyright|disclaimer|discussion|foot|footer|gdpr|legal|login|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pager|pagination|popup|promo|promoted|recommended|related"
    r"|replies|reply|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar"
    r"|widget)\b"
)
# Few keywords are reliable on inline elements, where "comment" usually means highlighted code.
_INLINE_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|adsby\w+|advert\w*|skip|sponsored)\b"
)
_HEADER_NAMES = re.compile(r"\b(?:head|header)\b")
_ARTICLE_NAMES = re.compile(r"\b(?:article|entry|post|story)\b")
# A name such as "has-sidebar" or "tag-social" describes an element's contents, not its purpose.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LABEL_CHARS = 30
# Python rejects integers with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element that tracks its own text length and, for blocks, that of inline descendants.

    `opening` is the element containing the subtree's first text. Subtree totals are computed later.
    """

    def __init__(
        self, tag: str, parent: "Element | None", attributes: dict[str, str]
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.children = []
        self.classes = attributes.get("class", "")
        self.block = self if tag in _BLOCKS else parent.block
        self.is_unseen = tag in _NON_TEXT_TAGS or bool(parent and parent.is_unseen)
        self.is_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.is_link)
        )
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.in_main = self.is_main or bool(parent and parent.in_main)
        self.article = self if tag == "article" else parent and parent.article
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _is_hidden_or_boilerplate(attributes)
        )
        self.names = _name_words(tag, attributes) if attributes else tag
        self.is_suspect = tag == "form" or self._has_furniture_name()
        self.opening: Element | None = None
        self.own_chars = self.line_chars = self.line_link_chars = 0
        self.chars = self.link_chars = self.menu_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0

    @property
    def is_link_line(self) -> bool:
        """Whether this block's text is a link with at most a short label, as in a menu or byline."""
        non_link_chars = self.line_chars - self.line_link_chars
        return (
            self.line_link_chars > 0
            and non_link_chars <= _LABEL_CHARS
            and self.tag not in HEADINGS
        )

    @property
    def has_article_name(self) -> bool:
        """Whether the tag, class or ID contains an article keyword."""
        return bool(_ARTICLE_NAMES.search(self.names))

    def _has_furniture_name(self) -> bool:
        if self.tag in HEADINGS or self.names == self.tag != "header":
            return False
        if self.block is not self:
            return bool(_INLINE_BOILERPLATE_NAMES.search(self.names))
        is_article_content = self.article or self.in_main or self.has_article_name
        is_page_header = _HEADER_NAMES.search(self.names) and not is_article_content
        return bool(_BOILERPLATE_NAMES.search(self.names) or is_page_header)


def _name_words(tag: str, attributes: dict[str, str]) -> str:
    names = f"{tag} {attributes.get('class', '')} {attributes.get('id', '')}"
    return " ".join(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))).lower()


def _is_hidden_or_boilerplate(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


class Page(HTMLParser):
    """A parsed HTML page.

    `elements` is in document order, starting with the body. `runs` holds (block number, element,
    text) tuples. Missing and unmatched end tags are tolerated. Parsing is iterative, so nesting
    depth is unlimited.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None, {})]
        self.runs: list[tuple[int, Element, str]] = []
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._block_number, self._follows_break = 0, False
        self.feed(_LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()

    def _end(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and consecutive ones as a block boundary."""
        self._block_number += self._follows_break
        self._follows_break = True
        self.runs.append((self._block_number, self._current, " "))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip from `<![` to the next `>`, as browsers do. The base class raises on most such input."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._line_break()
        elif tag in _BLOCKS and not self._current.is_unseen:
            self._block_number += 1
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(block)
        if tag not in _VOID_TAGS:
            element = Element(
                tag, self._current, {name: value or "" for name, value in attrs}
            )
            self._current.children.append(element)
            self.elements.append(element)
            self._open[tag].append(element)
            self._current = element

    def handle_endtag(self, tag: str) -> None:
        open_elements = self._open[tag]
        can_span_blocks = tag in _BLOCKS or tag in _NON_TEXT_TAGS or tag == "a"
        if open_elements and (
            can_span_blocks or open_elements[-1].block is self._current.block
        ):
            self._end(open_elements[-1])
        self._block_number += tag in _BLOCKS and not self._current.is_unseen

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            chars = len(data.strip())
            self._current.own_chars += chars
            self._current.block.line_chars += chars
            self._current.block.line_link_chars += chars * self._current.is_link
            self._follows_break &= not chars
            self.runs.append((self._block_number, self._current, data))
            ancestor = self._current
            while chars and ancestor and not ancestor.opening:
                ancestor.opening = self._current
                ancestor = ancestor.parent
