"""Parse an HTML page into lines of text in a single pass with the standard library's `HTMLParser`.

Lines are split at block tags, so minified and indented pages produce the same lines.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
CELL_TAGS = frozenset("td th caption summary address".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div fieldset footer form header hgroup hr html legend "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "script style template noscript title svg iframe object canvas audio video".split()
)
_FORM_CONTROL_TAGS = frozenset("button select textarea label".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that commonly identify page sections outside the article, ads, reader comments and
# widgets. A name counts as boilerplate only if all its other words describe position or layout.
PAGE_SECTION_WORDS = frozenset(
    "nav navbar navigation menu toolbar topbar header masthead banner footer contentinfo sidebar aside complementary "
    "widget form".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply disqus".split())
_WIDGET_WORDS = frozenset(
    "breadcrumb breadcrumbs pagination pager copyright related recommended share sharing social cookie cookies consent "
    "gdpr notice alert popup modal dialog newsletter subscribe signup login search".split()
)
_BOILERPLATE_WORDS = PAGE_SECTION_WORDS | _ADVERT_WORDS | _COMMENT_WORDS | _WIDGET_WORDS
_LAYOUT_WORDS = frozenset(
    "site page global main primary secondary top bottom left right side mid middle inline inner outer sticky mobile "
    "area bar block body box button buttons card column container icons item items link links list panel row section "
    "slot text thread tools unit wrap wrapper zone article articles post posts entry story stories user reader".split()
)
_TOPIC_WORDS = frozenset(
    "advertising navigation copyright sharing social cookies consent search form".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `marks` holds the keywords from its tag, class, id or role that identify it as boilerplate. If a keyword appears in
    an ambiguous name, such as `related-work`, the element is flagged as `suspect` instead.
    """

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    classes: str = ""
    marks: frozenset[str] = frozenset()
    suspect: bool = False
    landmark: bool = False
    names_article: bool = False
    hidden: bool = False
    in_link: bool = False
    block: "Element | None" = None

    @property
    def lines(self) -> int:
        """The number of lines the element spans."""
        return self.end - self.first

    @property
    def kind(self) -> tuple:
        """A grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


@dataclass(slots=True)
class Line:
    """Text between two block tags, with the number of tags since the previous line."""

    text: str
    tags: int
    links: int
    link_chars: int
    block: Element


def parse(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and the block elements in document order, starting with the root element."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html", None, 0)
        root.block = root
        self.lines, self.blocks = [], [root]
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._tags = 0
        self._links = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(
            tag,
            parent.block,
            len(self.lines),
            in_link=parent.in_link,
            block=parent.block,
        )
        element.hidden = (
            parent.hidden or tag in _INVISIBLE_TAGS or tag in _FORM_CONTROL_TAGS
        )
        element.landmark = tag in ("article", "main")
        element.marks = _BOILERPLATE_TAGS & {tag}
        if attrs and tag not in ("html", "body"):
            self._read_attributes(element, {name: value or "" for name, value in attrs})
        if tag in _BLOCK_TAGS:
            element.block = element
            self.blocks.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _read_attributes(self, element: Element, attributes: dict[str, str]) -> None:
        element.classes = attributes.get("class", "")
        for attribute in ("class", "id", "role"):
            for name in attributes.get(attribute, "").split():
                _classify_by_name(
                    element,
                    {word.lower() for word in _NAME_WORD.findall(name)},
                    is_id=attribute == "id",
                )
        element.landmark |= (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        is_inline_ad = element.tag not in _BLOCK_TAGS and bool(
            element.marks & _ADVERT_WORDS
        )
        is_invisible = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element.hidden |= is_inline_ad or is_invisible
        if element.tag == "a" and "href" in attributes:
            element.in_link = True
            self._links += 1

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` and any unclosed descendants."""
        while True:
            element = self._open.pop()
            if element.block is element:
                self._end_line(element)
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self, block: Element | None = None) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._links,
                    self._link_chars,
                    block or self._open[-1].block,
                )
            )
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0


def _classify_by_name(element: Element, words: set[str], is_id: bool) -> None:
    """Update the element's article and boilerplate flags from the words of one class, id or role name.

    Heading and section ids are usually generated from the title, so they describe the topic rather than the purpose.
    """
    element.names_article |= bool(words & _ARTICLE_WORDS)
    if not (keywords := words & _BOILERPLATE_WORDS) or (
        is_id and element.tag in HEADING_TAGS
    ):
        return
    if words - keywords - _LAYOUT_WORDS or (
        is_id and element.tag == "section" and keywords <= _TOPIC_WORDS
    ):
        element.suspect = True
    else:
        element.marks |= keywords
