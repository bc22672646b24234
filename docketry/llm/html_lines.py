"""Convert HTML to text with one line per block and blank lines between sections.

Pages are often minified, so line breaks follow block elements rather than the source. Container
boundaries produce blank lines, as stripping the tags from indented HTML would. Content that the
markup identifies as boilerplate or as a different article is removed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, which describe an element's contents or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set(
        "address br caption dd details dialog dl dt fieldset figcaption figure hr".split()
    )
    | set("li menu ol summary table tbody tfoot th thead tr ul".split())
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/ID keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_ADVERT_WORDS = set(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social "
    "subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}

_LINK_DENSITY_THRESHOLD = 0.5
_ARTICLE_LINK_DENSITY_THRESHOLD = 0.8
# An element qualifies as an article candidate if it has at least this fraction of the page's text.
_MIN_ARTICLE_TEXT_RATIO = 1 / 3
# Maximum length of a user comment's byline (author and date).
_MAX_BYLINE_CHARS = 100


class Lines(NamedTuple):
    """A page's text lines and the index of the article's first line, if known from the markup."""

    texts: list[str]
    opening: int | None


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    names_article: bool = False
    depth: int = 0
    block: _Element | None = None
    chars: int = 0
    has_headline: bool = False


class _Block(NamedTuple):
    text: str
    link_chars: int
    element: _Element

    def is_links(self, threshold: float) -> bool:
        return self.link_chars > threshold * len(self.text)

    def is_loose(self) -> bool:
        """Check if the text is directly in a container, not a paragraph, heading, item or cell."""
        return self.element.tag in _CONTAINER_TAGS and self.element.tag != "td"


class _Page:
    """Lenient, non-recursive HTML parser that collects elements and text blocks in order."""

    def __init__(self, source: str):
        self.root = self._open = _Element("")
        self.root.block = self.root
        self.elements, self.blocks = [self.root], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = position = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        in_inline_boilerplate = (
            self._open.is_furniture and self._open is not self._open.block
        )
        if source and not in_inline_boilerplate:
            self._pieces.append(text := html.unescape(source))
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(_Block(text, self._link_chars, self._open.block))
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        if tag in _BLOCK_TAGS and self._open.block.tag == "p":
            self._end("p")
        while (current := self._open if tag == "a" else self._open.block).tag in (
            _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._end(current.tag)
        parent = self._open
        element = _parse_element(tag, attributes)
        element.parent, element.depth = parent, parent.depth + 1
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if element.is_header and not any(
            map(self._open_tags.get, ("article", "main", "section"))
        ):
            element.is_furniture |= not (element.names_article or parent.names_article)
        if tag not in _BLOCK_TAGS and parent is not parent.block:
            element.is_furniture |= parent.is_furniture
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._open = element

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants.

        Inline tags other than links and boilerplate tags never close a block.
        """
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            current = self._open
            if current is current.block:
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _BOILERPLATE_TAGS
                    and tag != "a"
                ):
                    return
                self._end_block()
            self._open_tags[current.tag] -= 1
            self._open = current.parent
            if current.tag == tag:
                return


def _parse_element(tag: str, source: str) -> _Element:
    """Create an element and classify it by its tag and attributes."""
    element = _Element(
        tag, None, tag in _BOILERPLATE_TAGS, tag == "header", tag == "article"
    )
    if source and tag not in ("html", "body"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(source)
        }
        names = f"{attrs.get('class', '')} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}"
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
        }
        element.names_article = bool(words & _ARTICLE_WORDS)
        element.is_header |= bool(words & _HEADER_WORDS)
        element.is_article |= attrs.get("role") == "article"
        element.is_furniture |= bool(
            words & (_BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _ADVERT_WORDS)
            or attrs.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
    return element


def extract_text_lines(source: str) -> Lines:
    """Extract decoded, whitespace-normalized text blocks, with blank lines between sections."""
    page = _Page(source)
    blocks = _remove_boilerplate(page)
    article = _find_article(page, blocks)
    if article is None:
        core = _collect_subtrees(page, _find_headline_container(page))
        sections = {
            element for element in page.elements if element.tag in ("main", "section")
        }
        blocks = _exclude_subtrees(page, blocks, _find_unmarked_comments(blocks, core))
        return _render_lines(blocks, core, core | _collect_subtrees(page, sections))
    core = _collect_subtrees(page, {article})
    return _render_lines(
        _exclude_subtrees(page, blocks, _find_other_articles(page, article) - core),
        core,
        core,
    )


def _remove_boilerplate(page: _Page) -> list[_Block]:
    """Return the text blocks outside boilerplate elements.

    A wrapper containing the headline and most of the remaining text is kept regardless of its tag
    or attributes, as is a form that wraps the whole page.
    """
    _annotate_text_stats(page, page.blocks)
    boilerplate = [
        element
        for element in page.elements
        if element.is_furniture
        and (element.tag != "form" or element.chars < page.root.chars)
    ]
    blocks = _exclude_subtrees(
        page,
        page.blocks,
        {element for element in boilerplate if not element.has_headline},
    )
    _annotate_text_stats(page, blocks)
    return _exclude_subtrees(
        page,
        blocks,
        {element for element in boilerplate if 2 * element.chars < page.root.chars},
    )


def _exclude_subtrees(
    page: _Page, blocks: list[_Block], roots: set[_Element]
) -> list[_Block]:
    excluded = _collect_subtrees(page, roots)
    return [block for block in blocks if block.element not in excluded]


def _find_article(page: _Page, blocks: list[_Block]) -> _Element | None:
    """Return the best candidate among the elements marked as articles, if any."""
    _annotate_text_stats(page, blocks)
    candidates = [
        element
        for element in page.elements
        if element.is_article
        and element.chars
        and (
            element.has_headline
            or element.chars >= _MIN_ARTICLE_TEXT_RATIO * page.root.chars
        )
    ]
    return max(
        candidates,
        key=lambda element: (element.has_headline, element.chars),
        default=None,
    )


def _find_other_articles(page: _Page, article: _Element) -> set[_Element]:
    """Return the elements marked as articles, excluding ``article`` and its ancestors."""
    other_articles = {element for element in page.elements if element.is_article}
    while article is not None:
        other_articles.discard(article)
        article = article.parent
    return other_articles


def _find_headline_container(page: _Page) -> set[_Element]:
    """Find the container of the headline and its text, if any. The article may extend beyond it."""
    headline_chars = max(
        (element.chars for element in page.elements if element.tag == "h1"), default=0
    )
    candidates = [
        element
        for element in page.elements
        if (element.has_headline or element.tag == "main")
        and element.tag in _CONTAINER_TAGS
        and element.tag != "body"
        and element.chars > headline_chars
    ]
    if not candidates:
        return set()
    min_chars = min(
        _MIN_ARTICLE_TEXT_RATIO * page.root.chars,
        max(element.chars for element in candidates),
    )
    return {
        max(
            (element for element in candidates if element.chars >= min_chars),
            key=lambda element: element.depth,
        )
    }


def _find_unmarked_comments(blocks: list[_Block], core: set[_Element]) -> set[_Element]:
    """Find unmarked user comments after a ``core`` that ends with a link-heavy block.

    A comment is a wrapper holding only a byline and a message, each directly in its own container.
    """
    core_end = max(
        (i for i, block in enumerate(blocks) if block.element in core), default=None
    )
    if core_end is None or not blocks[core_end].is_links(_LINK_DENSITY_THRESHOLD):
        return set()
    return {
        wrapper
        for byline, message in pairwise(blocks[core_end + 1 :])
        if byline.is_loose()
        and message.is_loose()
        and len(byline.text) <= _MAX_BYLINE_CHARS
        and (wrapper := byline.element.parent) is message.element.parent
        and byline.element is not message.element
        and wrapper.chars <= len(byline.text) + len(message.text)
    }


def _annotate_text_stats(page: _Page, blocks: list[_Block]) -> None:
    """Recompute each element's non-link character count and headline flag from ``blocks``."""
    for element in page.elements:
        element.chars, element.has_headline = 0, False
    for text, link_chars, element in blocks:
        element.chars += max(len(text) - link_chars, 0)
        element.has_headline |= element.tag == "h1"
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline


def _collect_subtrees(page: _Page, roots: set[_Element]) -> set[_Element]:
    collected = set(roots)
    for element in page.elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _render_lines(
    blocks: list[_Block], core: set[_Element], body: set[_Element]
) -> Lines:
    """Render one line per block, with blank lines between sections.

    A heading stays attached to the next block. The article's ``core`` is treated as one section,
    regardless of any wrappers and links inside it. That section extends to the last paragraph of
    ``body``, which consists of the core and its surrounding sections.
    """
    texts = [_render_block(block, body) for block in blocks]
    non_empty = [(i, block) for i, block in enumerate(blocks) if texts[i]]
    start_elements = core | _find_outer_headlines(blocks, core)
    first = next(
        (i for i, block in non_empty if block.element in start_elements), len(blocks)
    )
    article_indices = (
        i
        for i, block in non_empty
        if block.element in (core if block.is_loose() else body)
    )
    last = max(article_indices, default=0)
    lines, article_start = [], None
    for i, text in enumerate(texts):
        previous = blocks[max(i - 1, 0)].element
        element = blocks[i].element
        in_article = first < i <= last
        follows_heading = previous.tag in _HEADING_TAGS and element.tag != "h1"
        if not (in_article or follows_heading):
            lines += [""] * _count_container_boundaries(previous, element)
        if i == first:
            article_start = len(lines)
        if text or not in_article:
            lines.append(text)
    return Lines(lines, article_start)


def _render_block(block: _Block, body: set[_Element]) -> str:
    """Return the block's text, or "" if it is link-heavy and not prose in the article ``body``."""
    if block.element not in body:
        return "" if block.is_links(_LINK_DENSITY_THRESHOLD) else block.text
    is_menu = block.element.tag not in _PROSE_TAGS and block.is_links(
        _ARTICLE_LINK_DENSITY_THRESHOLD
    )
    return "" if is_menu else block.text


def _find_outer_headlines(blocks: list[_Block], core: set[_Element]) -> set[_Element]:
    """Return headlines that have sibling text, unless ``core`` already contains a headline."""
    headlines = {block.element for block in blocks if block.element.tag == "h1"}
    if headlines & core:
        return set()
    return {
        headline for headline in headlines if headline.parent.chars > headline.chars
    }


def _count_container_boundaries(left: _Element, right: _Element) -> int:
    """Count the containers exited and entered between two elements.

    Siblings with the same tag, other than ``td``, are treated as paragraphs with no boundary.
    """
    if left.parent is right.parent and left.tag == right.tag != "td":
        return 0
    num_boundaries = 0
    while left is not right:
        if left.depth < right.depth:
            left, right = right, left
        num_boundaries += left.tag in _CONTAINER_TAGS
        left = left.parent
    return num_boundaries
