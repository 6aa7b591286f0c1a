"""Parse an HTML page into lines of text, annotated with features from the markup. This code runs on executors.

Like a browser, the parser tolerates malformed HTML: unclosed, stray and misnested tags, and truncated pages. It runs
in time linear in the length of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_IGNORED_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "button",
    "select",
    "datalist",
    "label",
}
_BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
    "search",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_GROUPING_TAGS = {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "blockquote",
    "figure",
    "details",
    "hgroup",
}
_TABLE_TAGS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "th", "td"}
_CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "center",
    "fieldset",
    *_BOILERPLATE_TAGS,
}
_BLOCK_TAGS = {
    "p",
    "pre",
    "hr",
    "address",
    "figcaption",
    "summary",
    *_HEADING_TAGS,
    *_GROUPING_TAGS,
    *_TABLE_TAGS,
    *_CONTAINER_TAGS,
}
_SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS = _SIBLING_TAGS | {"tr": {"td", "th", "tr"}}

# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search "
    "header masthead banner footer contentinfo copyright sidebar aside complementary widget related recommended teaser "
    "notice alert alertdialog dialog modal popup cookie cookies consent gdpr paywall "
    "share sharing social newsletter subscribe signup login comment comments discussion disqus reply replies".split()
)
# Keywords that indicate article content, as in "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<!\S)(?:has|with|without|no)[-_]\S*+|(?<=\s)(?:tag|category)-\S*+"
)
_LONG_CHAR_REF = re.compile("(?<=&#)[0-9]{9,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """The text of one block, with its markup features.

    ``role`` is ``furniture`` (boilerplate), ``links``, ``headline`` or ``text``. Lines whose containers have the same
    path of tags and classes share a ``box`` id, and ``style`` is the block's own class. ``article`` identifies the
    enclosing element marked up as an article, or is 0 if there is none. ``weight`` is the line's contribution to its
    box's score as a candidate for the article body.
    """

    text: str
    role: str
    box: int
    style: str
    article: int
    weight: float


@dataclass(eq=False)
class _Element:
    """An HTML element. ``block`` and ``home`` are its nearest block and container; either may be the element itself."""

    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    home: _Element | None = None
    style: str = ""
    box: int = 0
    article: int = 0
    unseen: bool = False
    aside: bool = False
    marked: bool = False
    in_main: bool = False
    # Aggregated over the element's whole subtree once it is closed.
    prose: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_furniture: bool = False


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))


def _unescape_html(text: str) -> str:
    """Decode character references, truncated to 8 digits: already beyond Unicode, but within Python's digit limit."""
    return html.unescape(
        _LONG_CHAR_REF.sub(lambda digits: digits[0].lstrip("0")[:8] or "0", text)
        if "&#" in text
        else text
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, content)`` tokens of kind ``start`` (with attributes), ``end``, ``text`` or ``raw``."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        yield "text", "", page[pos : match.start()]
        pos, tag = match.end(), (match[2] or "").lower()
        if tag in _RAW_TEXT_TAGS and not match[1] and not _is_self_closing(match[3]):
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(page, pos)
                .start()
            )
            yield "raw", tag, page[pos:end]
            pos = end
        elif tag:
            yield "end" if match[1] else "start", tag, match[3]
    yield "text", "", page[pos:]


class _PageParser:
    """Tracks a page's open elements and collects ``blocks`` as (text, prose length, innermost block element)."""

    def __init__(self) -> None:
        self.current = _Element("")
        self.current.block = self.current.home = self.current
        self.elements = []
        self.open = Counter()
        self.boxes = {}
        self.blocks = []
        self.parts = []
        self.prose = 0
        self.after_break = False

    def text(self, text: str) -> None:
        if text and not self.current.unseen:
            self.parts.append(_unescape_html(text))
            length = len(self.parts[-1].strip())
            self.prose += 0 if self.current.aside else length
            self.after_break &= not length

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
            self.end_block()
        while tag in _BLOCK_TAGS and self.current.block.tag in (
            "p",
            *_HEADING_TAGS,
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(self.current.block.tag)
        if tag == "br":
            self.parts.append(" ")
            self.after_break = True
        elif tag not in _VOID_TAGS and not _is_self_closing(attributes):
            parsed_attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            self.current = self._element(tag, parsed_attributes)
            self.elements.append(self.current)
            self.open[self._scope(tag)] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self.open[self._scope(tag)]:
            while self.close().tag != tag:
                pass

    def close(self) -> _Element:
        """Close the innermost element."""
        closed, parent = self.current, self.current.parent
        self.open[self._scope(closed.tag)] -= 1
        parent.prose += closed.prose
        parent.has_headline |= closed.has_headline
        parent.has_main |= closed.has_main
        parent.has_furniture |= closed.has_furniture or closed.marked
        self.current = parent
        return closed

    def end_block(self) -> None:
        """Flush the buffered text, if any, to ``blocks``."""
        if text := " ".join("".join(self.parts).split()):
            block = self.current.block
            block.prose += self.prose
            block.has_headline |= block.tag == "h1"
            block.has_main |= block.tag == "h1" and block.article > 0
            self.blocks.append((text, self.prose, block))
        self.parts, self.prose, self.after_break = [], 0, False

    def _scope(self, tag: str) -> tuple:
        """Return a tag's scope key. Block end tags close all descendants; inline ones only match within their block."""
        return tag, (
            None if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else self.current.block
        )

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self.current
        is_block = tag in _BLOCK_TAGS
        css_class = attributes.get("class", "")
        # Ignore the id of a heading or section, since it is usually a slug of the title.
        has_slug_id = tag in _HEADING_TAGS or (
            tag == "section" and parent.article and attributes.get("id") != "comments"
        )
        hint_attributes = ("class", "role") if has_slug_id else ("class", "role", "id")
        hints = (
            _QUALIFIER.sub("", attributes[name])
            for name in hint_attributes
            if name in attributes
        )
        words = {word.lower() for hint in hints for word in _NAME_WORD.findall(hint)}
        boilerplate_markers = (
            set()
            if tag in ("html", "body")
            else words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        element = _Element(
            tag, parent, parent.block, parent.home, css_class, parent.box
        )
        element.article = parent.article or is_article * (len(self.elements) + 1)
        # An article's own header contains the headline, so keep it. A nested article is treated as a comment.
        if parent.article or parent.in_main or words & _ARTICLE_WORDS:
            boilerplate_markers -= {"header"}
        element.marked = bool(
            boilerplate_markers or (parent.article and tag == "article")
        )
        element.has_main = "main" in (tag, attributes.get("role"))
        element.in_main = parent.in_main or element.has_main
        element.aside = (
            parent.aside
            or (tag == "a" and "href" in attributes)
            or (element.marked and not is_block)
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        element.unseen = (
            parent.unseen
            or is_hidden
            or tag in _IGNORED_TAGS
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        # Drop inline ads, but keep sponsored links because they are part of the sentence.
        element.unseen |= (
            not is_block and tag != "a" and bool(boilerplate_markers & _ADVERT_WORDS)
        )
        if is_block:
            element.block = element
        if tag in _CONTAINER_TAGS or (tag == "td" and css_class):
            element.home, element.box = element, self.boxes.setdefault(
                (parent.box, tag, css_class), len(self.boxes) + 1
            )
        return element


def parse_page(page: str) -> tuple[str, list[Line]]:
    """Return a page's title and its lines in order, with character references decoded and whitespace collapsed.

    A single ``<br>`` counts as a space, and two in a row end the line.
    """
    parser, titles = _PageParser(), []
    for kind, tag, content in _tokenize_html(page.removeprefix("\ufeff")):
        if kind == "text":
            parser.text(content)
        elif kind == "start":
            parser.start(tag, content)
        elif kind == "end":
            parser.end(tag)
        elif tag == "title":
            titles.append(content.strip())
    parser.end_block()
    while parser.current.parent:
        parser.close()

    # A wrapper around the main content is not boilerplate, regardless of class. Nor is a form wrapping the whole page.
    for element in parser.elements:
        wraps_content = element.has_main or (
            element.has_headline and 2 * element.prose > parser.current.prose
        )
        wraps_page = (
            element.tag == "form"
            and element.has_furniture
            and element.prose == parser.current.prose
        )
        element.marked = element.parent.marked or (
            element.marked and not wraps_content and not wraps_page
        )
    return "".join(titles[:1]), list(_blocks_to_lines(parser.blocks))


def _blocks_to_lines(blocks: list[tuple[str, int, _Element]]) -> Iterator[Line]:
    # Treat a div that contains only one line as a paragraph of its parent container.
    containers = [
        (
            block.parent.home
            if block.tag == "div" and block.prose == prose_length
            else block.home
        )
        for _, prose_length, block in blocks
    ]
    containers_per_box = Counter(container.box for container in set(containers))
    headline_containers = {
        container
        for container, (*_, block) in zip(containers, blocks)
        if block.tag == "h1" and not block.marked
    }
    headline_articles = {container.article for container in headline_containers} - {0}
    for (text, prose_length, block), container in zip(blocks, containers):
        if block.marked or (
            headline_articles and block.article not in headline_articles
        ):
            role = "furniture"
        else:
            role = (
                "headline"
                if block.tag == "h1"
                else "links" if 2 * prose_length < len(text) else "text"
            )
        # Down-weight repeated containers of the same kind, such as comments or teasers.
        weight = (
            prose_length
            / math.sqrt(containers_per_box[container.box])
            * (2 if container in headline_containers else 1)
            * (4 if block.article else 1)
        )
        yield Line(
            text,
            role,
            container.box,
            block.style or "div" * (block.tag == "div"),
            block.article,
            weight,
        )
