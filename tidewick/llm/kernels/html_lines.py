"""Streaming HTML parser that extracts one line per text block without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body center div main td".split())
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (
    BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | SIBLING_TAGS
    | frozenset(
        "address blockquote br caption details dl fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr ol p pre section summary "
        "table ul".split()
    )
)

# Keywords that flag a class, id or role as boilerplate, unless the same name also contains a layout keyword.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass
class _Region:
    """A container's line range and the count of plain-text characters directly in it. An article is a single region."""

    first: int
    is_article: bool = False
    last: int = 0
    chars: int = 0


class _Element(NamedTuple):
    """An open element with its boilerplate markers and the regions for its child blocks and for its own text."""

    tag: str
    marks: set[str]
    is_unseen: bool
    inner: _Region
    outer: _Region


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root_region = _Region(0)
        self.stack = [_Element("", set(), False, root_region, root_region)]
        self.open = Counter()
        self.lines = []
        self.parts = []
        self.tags = 0
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            self.close_element("" if tag == "br" else "p")
            if tag in SIBLING_TAGS and self.stack[-1].tag == tag:
                self.close_element(tag)
        self.tags += 1
        if tag not in VOID_TAGS:
            self.stack.append(
                self.element(tag, {name: value or "" for name, value in attrs})
            )
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_unseen:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class would raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self.stack[-1]
        keywords = (
            set()
            if tag in ("html", "body", "main")
            else _find_boilerplate_keywords(attrs) | BOILERPLATE_TAGS & {tag}
        )
        markers = keywords - {"header"} if parent.inner.is_article else keywords
        # Some sites wrap the whole page in one form.
        inherited = (
            set()
            if tag == "main"
            else parent.marks - {"form"} if tag == "article" else parent.marks
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_ignored = (
            parent.is_unseen
            or tag in IGNORED_TAGS
            or is_hidden
            or bool(markers)
            and tag not in BLOCK_TAGS
        )
        opens_region = tag in CONTAINER_TAGS and not parent.inner.is_article
        inner = (
            _Region(len(self.lines), tag == "article") if opens_region else parent.inner
        )
        outer = (
            inner
            if inner.is_article
            else parent.inner if tag in BLOCK_TAGS else parent.outer
        )
        return _Element(tag, markers | inherited, is_ignored, inner, outer)

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        remaining = self.open[tag] - 1
        while self.open[tag] > remaining >= 0:
            element = self.stack.pop()
            self.open[element.tag] -= 1
            element.inner.last = len(self.lines) - 1

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element = self.stack[-1]
            plain_chars = 0 if element.marks else max(len(text) - self.link_chars, 0)
            element.outer.chars += plain_chars
            line = {
                "text": text,
                "plain_chars": plain_chars,
                "tags": self.tags,
                "is_furniture": bool(element.marks),
            }
            self.lines.append(
                line | {"is_title": self.open["h1"] > 0, "region": vars(element.outer)}
            )
        self.parts, self.tags, self.link_chars = [], 0, 0


def extract_lines(html: str | None) -> list[dict]:
    """Return the page's text blocks in order, each with its tag count, non-link character count and region."""
    parser = _LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    for element in parser.stack:
        element.inner.last = len(parser.lines) - 1
    return parser.lines


def _find_boilerplate_keywords(attrs: dict[str, str]) -> set[str]:
    names = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    ).split()
    split_names = (
        [word.lower() for word in re.split("[^A-Za-z]|(?<=[a-z])(?=[A-Z])", name)]
        for name in names
    )
    return {
        word
        for words in split_names
        if LAYOUT_KEYWORDS.isdisjoint(words)
        for word in BOILERPLATE_KEYWORDS.intersection(words)
    }
