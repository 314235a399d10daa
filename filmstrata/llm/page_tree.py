"""Parses a web page into a tree of block elements that index into a flat list of text blocks."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from filmstrata.llm import markup
from filmstrata.llm.page_marks import ElementHints, read_marks

PARAGRAPH_TAGS = markup.HEADINGS | {"p", "pre"}

# Open elements implicitly closed by each start tag. Any block element also closes an open paragraph.
_ENDED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_ENDED_BY["tr"] = {"td", "th", "tr"}


@dataclass(eq=False, slots=True)
class Element:
    """An element spanning the page's blocks from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: "Element | None"
    start: int
    end: int = 0
    marks: ElementHints = ElementHints()
    children: list["Element"] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) pair, shared by elements rendered from the same template."""
        return self.tag, self.marks.classes

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """The text between two block tags, with counts of the links starting in it and of its link characters."""

    text: str
    links: int
    link_chars: int
    owner: Element


class BlockTotals:
    """Prefix sums of a per-block value, for looking up the total over any element's blocks."""

    def __init__(self, block_values: Iterable[int]):
        self._before = [0, *accumulate(block_values)]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


class PageTree:
    """A parsed page with `blocks` and `elements` in document order. Tolerates missing or misplaced end tags."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._links = 0
        self._link_chars = 0
        self._in_link = False
        self._muted_by: list[str] = []
        for kind, tag, value in markup.tokenize_html(html):
            if kind == markup.TEXT:
                self._add_text(value)
            elif kind == markup.OPEN:
                self._start(tag, value)
            elif kind == markup.CLOSE:
                self._end(tag)
        self._end_block()
        while self._current:
            self._leave()

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(markup.collapse_whitespace(text))

    def _end_block(self) -> None:
        if text := markup.collapse_whitespace("".join(self._pieces)):
            self.blocks.append(
                Block(text, self._links, self._link_chars, self._current)
            )
        self._pieces, self._links, self._link_chars = [], 0, 0

    def _leave(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        self._open[element.tag] -= 1
        return element.tag

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in markup.BLOCK_TAGS
        is_self_closing = not is_block and f" {attributes}".endswith(('"/', "'/", " /"))
        is_empty = is_self_closing or tag in markup.VOID_TAGS or tag in ("body", "html")
        if self._muted_by:
            if not is_empty and (is_block or tag == self._muted_by[0]):
                self._muted_by.append(tag)
            return
        if is_block:
            self._end_block()
        if is_empty:
            return
        # Ignore attributes inside <pre>, where classes such as `comment` are only syntax highlighting.
        hints = read_marks(
            tag, "" if self._open["pre"] else attributes, self._current.marks.in_article
        )
        if is_block:
            while self._current.tag == "p" or self._current.tag in _ENDED_BY.get(
                tag, ()
            ):
                self._leave()
            element = Element(tag, self._current, len(self.blocks), marks=hints)
            self._current.children.append(element)
            self.elements.append(element)
            self._current = element
            self._open[tag] += 1
        elif hints.is_furniture:
            self._muted_by.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link

    def _end(self, tag: str) -> None:
        if self._muted_by:
            if tag == self._muted_by[-1]:
                self._muted_by.pop()
                return
            if tag == self._muted_by[0] or self._open[tag]:
                self._muted_by.clear()
        if tag == "a" or self._open[tag]:
            self._in_link = False
        if tag in markup.BLOCK_TAGS:
            self._end_block()
            while self._open[tag] and self._leave() != tag:
                pass
