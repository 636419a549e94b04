"""Parse HTML pages into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class or id tokens that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Class names such as "has-sidebar" or "tag-cookies" describe an element's layout or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:category|tag)-"
)
_ARTICLE_NAME_PATTERN = re.compile("article|entry|post|story")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTMLParser raises on unknown marked sections and on numeric character references with thousands of digits.
_UNPARSABLE_PATTERN = re.compile(r"<!\[|&#[0-9]{100,}")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    `region` is the closest enclosing article or main element, which may be the element itself. `furniture` is true
    for boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    region: "Element | None" = None
    classes: str = ""
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    only_header: bool = False
    holds_content: bool = False

    @property
    def kin(self) -> object:
        """Grouping key for parts of one text: siblings with the same tag and classes (optional for `section`)."""
        return (
            (self.parent, self.tag, self.classes)
            if self.classes or self.tag == "section"
            else self
        )


@dataclass(slots=True)
class Block:
    """The text between two block boundaries and its enclosing block-level element."""

    text: str
    link_density: float
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADINGS


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _UNPARSABLE_PATTERN.sub(
            lambda match: "<! [" if match[0] == "<![" else "&#0", html
        )
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements: list[Element] = []
        self._open = [Element("")]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_blocks[-1].tag == "p" or self._open_blocks[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1].tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            if closed.tag == tag:
                break

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.linked else 0
            self._after_break = self._after_break and data.isspace()

    def close(self):
        super().close()
        self._end_block()
        self._settle_furniture()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = Element(tag, parent, parent.region, attributes.get("class", ""))
        element.unseen = parent.unseen or tag in _NON_TEXT_TAGS or is_hidden
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        if tag in _BLOCK_TAGS:
            signals = _detect_boilerplate_signals(tag, attributes)
            element.furniture, element.only_header = bool(signals), signals == {
                "header"
            }
            element.holds_content = (
                tag in ("body", "main") or attributes.get("role") == "main"
            )
            if tag in ("article", "main") or attributes.get("role") == "main":
                element.region = element
            self._open_blocks.append(element)
        if tag == "h1" and element.region and not element.region.furniture:
            element.region.holds_content = True
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(
                Block(text, self._link_chars / len(text), self._open_blocks[-1])
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting main content wrappers and article titles."""
        paragraph_counts = Counter(
            element.parent for element in self._elements if element.tag == "p"
        )
        for element in reversed(self._elements):
            is_content_heading = (
                element.tag == "h1"
                and paragraph_counts[element.parent] > 1
                and not element.parent.furniture
            )
            element.parent.holds_content |= element.holds_content or is_content_heading
        for element in self._elements:
            parent = element.parent
            if parent.furniture:
                element.only_header = parent.only_header and (
                    element.only_header or not element.furniture
                )
            is_title = element.tag in _HEADINGS and element.only_header
            is_title = is_title and bool(
                element.region or _ARTICLE_NAME_PATTERN.search(parent.classes)
            )
            element.furniture = (element.furniture or parent.furniture) and not (
                element.holds_content or is_title
            )


def _detect_boilerplate_signals(tag: str, attributes: dict[str, str]) -> set[str]:
    signals = {tag} & _BOILERPLATE_TAGS
    if attributes:
        # Ignore heading ids, which are usually link anchors derived from the heading text.
        names = f"{attributes.get('class', '')} {'' if tag in _HEADINGS else attributes.get('id', '')}".split()
        tokens = (
            token
            for name in names
            if not _MODIFIER_NAME_PATTERN.search(name)
            for token in _NAME_TOKEN_PATTERN.findall(name)
        )
        signals |= _BOILERPLATE_NAMES.intersection(map(str.lower, tokens))
        signals |= _BOILERPLATE_ROLES & {attributes.get("role")}
    return signals
