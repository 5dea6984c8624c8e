"""Parse an HTML page into nested elements and visible text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:((?i:script|style|title|textarea))(?![^\s>]){_ATTRIBUTES}(?<!/)>((?:[^<]++|<(?!/(?i:\1)\b))*+)[^>]*+>?"
    rf"|(/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references to eight significant digits, which is already outside the Unicode range.
# Python refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Layout containers, and the block elements that structure the text inside them.
CONTAINER_TAGS = frozenset(
    "html body div main article nav aside header footer form td center dialog menu".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p section hgroup blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption "
    "address details summary fieldset".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "noscript template svg canvas iframe object video audio select button datalist".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags and class/id/role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_LAYOUT_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    `step` is its path segment: the tag and first class. `path` is a hash of the segments from the root, including
    each container's index among siblings with the same segment. `furniture` flags boilerplate.
    """

    tag: str
    step: str
    parent: "Element | None"
    path: int
    furniture: bool = False
    hidden: bool = False


class TextBlock(NamedTuple):
    """A run of visible text with whitespace collapsed, and the number of its characters inside links."""

    element: Element
    text: str
    link_chars: int

    @property
    def prose_chars(self) -> int:
        return len(self.text) - self.link_chars

    @property
    def path(self) -> int:
        """The element's path hash, extended with this block's text."""
        return _extend_path_hash(~self.element.path, self.text)


@dataclass(slots=True)
class Page:
    """A parsed HTML page.

    `parts` holds the elements and text blocks in document order, starting with the root. `anchors` and `metas` hold
    the raw attribute strings of the <a> and <meta> tags.
    """

    parts: list[Element | TextBlock]
    title: str | None = None
    anchors: list[str] = field(default_factory=list)
    metas: list[str] = field(default_factory=list)

    def blocks(self) -> list[TextBlock]:
        return [part for part in self.parts if type(part) is TextBlock]


def attributes(raw: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_entities(a or b or c)
        for name, a, b, c in reversed(_ATTRIBUTE.findall(raw))
    }


def collapse_whitespace(text: str) -> str:
    """Trim `text` and replace each run of whitespace with a single space."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def parse_page(html: str) -> Page:
    """Parse `html`. Unclosed elements end with their parent or the page, and unmatched end tags are ignored."""
    parser = _PageParser()
    leading_text, *tokens = _MARKUP.split(html)
    parser.text(leading_text.removeprefix("\ufeff"))
    for raw_tag, raw_text, tag, raw_attributes, text in batched(tokens, 5):
        if tag is None:
            if raw_tag and parser.page.title is None and raw_tag.lower() == "title":
                parser.page.title = collapse_whitespace(_decode_entities(raw_text))
        elif tag[0] == "/":
            parser.end(tag[1:].lower())
        else:
            parser.start(tag.lower(), raw_attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page


def _decode_entities(text: str) -> str:
    """Decode the character references in `text`. Invalid code points become U+FFFD."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extend_path_hash(path_hash: int, segment: str) -> int:
    """Extend a path hash with `segment`. The result stays below 2**63 so that it fits in a Spark bigint."""
    return xxh3_64_intdigest(segment.encode(), path_hash) >> 1


@lru_cache(maxsize=4096)
def _classify_element(tag: str, raw_attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path segment, whether it is marked as boilerplate, and whether it is hidden."""
    if tag in ("html", "body"):
        return tag, False, False
    attrs = attributes(raw_attributes)
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_LAYOUT_CLASS_PREFIXES)
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", semantic_names)
    }
    segment = f"{tag}.{re.sub(r'[0-9]{3,}', '', names[0])}" if names else tag
    hidden = (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    return (
        segment,
        tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_KEYWORDS),
        hidden,
    )


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("html", "", None, 0)]
        self.page = Page(self._open.copy())
        self._n_open: Counter[str] = Counter()
        self._n_siblings: Counter[tuple[Element, str]] = Counter()
        self._owner, self._texts = self._open[0], []
        self._in_link, self._link_chars = False, 0

    def text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._owner = self._open[-1]
            self._texts.append(_decode_entities(text))
            if self._in_link:
                self._link_chars += len(self._texts[-1].strip())

    def end_block(self) -> None:
        if self._texts:
            if text := collapse_whitespace("".join(self._texts)):
                self.page.parts.append(
                    TextBlock(self._owner, text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, raw_attributes)
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()
            self.page.anchors.append(raw_attributes)
        elif tag == "meta":
            self.page.metas.append(raw_attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _VOID_TAGS and not raw_attributes.endswith("/"):
            # Track inline elements only when their text is hidden, without splitting the enclosing text block.
            parent = self._open[-1]
            segment, _, hidden = _classify_element(tag, raw_attributes)
            if hidden or parent.hidden:
                self._push(Element(tag, segment, parent, parent.path, hidden=True))

    def _start_block(self, tag: str, raw_attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop()
        parent = self._open[-1]
        segment, boilerplate, hidden = _classify_element(tag, raw_attributes)
        seed = parent.path
        if tag in CONTAINER_TAGS:
            seed ^= self._n_siblings[parent, segment]
            self._n_siblings[parent, segment] += 1
        element = Element(
            tag,
            segment,
            parent,
            _extend_path_hash(seed, segment),
            boilerplate,
            hidden or parent.hidden,
        )
        if not parent.hidden:
            self.end_block()
            self.page.parts.append(element)
        self._push(element)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].hidden:
            self.end_block()
            self._in_link = False
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag
