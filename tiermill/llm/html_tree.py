"""Parse possibly malformed HTML into an element tree and its text blocks."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block of text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline formatting elements. Closing one does not close the blocks opened inside it.
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
# Maps each start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with a reference to its nearest enclosing block-level element."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    in_link: bool = False
    enclosing_block: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, stored as (innermost element, text) pairs."""

    element: Element
    parts: list[tuple[Element, str]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (root first) and text blocks, both in document order."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", {}, None)
        root.enclosing_block = root
        self.elements = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._in_block = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._in_block = False
            tags_to_close = {"p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())}
            while (
                enclosing_tag := self._open[-1].enclosing_block.tag
            ) in tags_to_close:
                self.handle_endtag(enclosing_tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            # A single <br> is whitespace; two in a row separate paragraphs.
            self._in_block &= not self._after_break
            self.handle_data(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            attributes = dict(attrs)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            element = Element(tag, attributes, parent, in_link)
            element.enclosing_block = (
                element if tag in _BLOCK_TAGS else parent.enclosing_block
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        self._in_block &= not is_block
        while self._open_tags[tag]:
            innermost_tag = self._open[-1].tag
            if innermost_tag in _BLOCK_TAGS:
                if tag in _FORMATTING_TAGS:
                    break
                self._in_block = False
            self._open_tags[self._open.pop().tag] -= 1
            if innermost_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not data.isspace():
            self._after_break = False
            if not self._in_block:
                self.blocks.append(Block(element.enclosing_block, []))
                self._in_block = True
        if self._in_block:
            self.blocks[-1].parts.append((element, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
