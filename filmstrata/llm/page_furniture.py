"""Detects boilerplate around a page's article using markup hints, falling back to structural heuristics."""

import re
from collections import Counter
from collections.abc import Callable, Iterable

from filmstrata.llm.markup import HEADINGS
from filmstrata.llm.page_tree import BlockTotals, Element, PageTree

# A container must exceed this link density to count as a menu.
MENU_LINK_DENSITY = 0.7
# Exclusive upper bound on the length of a caption or byline.
CAPTION_CHARS = 50
# A line with at least this many links and only separators between them also counts as a menu.
LINK_BAR_LINKS = 3

_MENU_TAGS = frozenset({"div", "ol", "section", "table", "ul"})
_WRAPPER_TAGS = frozenset({"article", "div", "form", "main", "section", "table"})
_ENTRY_TAGS = frozenset({"article", "div", "li"})
_NO_BYLINE_TAGS = frozenset({"h1", "h2", "h3", "p", "pre"})

# Headings that introduce reader comments, related articles or ads.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(\d+\s)? ((reader|user)\S*\s)? (comments?|replies|responses|comentarios|commentaires|kommentare) [\s\d():]*
    | leave\sa\s(comment|reply) | related\s(articles|posts|stories) | advertisement | sponsored""",
    re.IGNORECASE | re.VERBOSE,
)


def _with_descendants(
    page: PageTree, predicate: Callable[[Element], bool]
) -> set[Element]:
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _has_boilerplate_heading(page: PageTree, element: Element) -> bool:
    """Return whether an element starts with a boilerplate heading, exempting article sections with child paragraphs."""
    if (
        not element.parent
        or element.marks.is_content
        or element.end - element.start < 2
    ):
        return False
    first_block = page.blocks[element.start]
    if (
        first_block.owner.parent is not element
        or first_block.owner.tag not in HEADINGS - {"h1"}
    ):
        return False
    is_article_section = element.marks.in_article and any(
        child.tag == "p" for child in element.children
    )
    has_title = any(child.tag == "h1" for child in element.children)
    return (
        not is_article_section
        and not has_title
        and bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text))
    )


def _find_article_wrappers(page: PageTree, flagged: set[Element]) -> set[Element]:
    """Return forms and layout containers that are flagged as boilerplate but actually wrap the article.

    A wrapper contains either the title and most of the page's text, or content that starts with a heading
    when there is no comparable content outside the flagged elements.
    """
    chars = BlockTotals(len(block.text) for block in page.blocks)
    title_ancestors = _with_ancestors(
        element for element in page.elements if element.tag in ("h1", "main")
    )
    wrappers = {
        node
        for node in title_ancestors
        if 2 * chars[node] > chars[page.elements[0]] and node.end - node.start > 2
    }
    if not any(
        element.tag in ("article", "h1", "h2") and element not in flagged
        for element in page.elements
    ):
        unflagged_chars = sum(
            len(block.text) for block in page.blocks if block.owner not in flagged
        )
        candidates = (
            element
            for element in page.elements
            if element.marks.is_content and chars[element] > 2 * unflagged_chars
        )
        with_heading = [
            element
            for element in candidates
            if page.blocks[element.start].owner.tag in ("h1", "h2")
        ]
        wrappers |= _with_ancestors(with_heading[:1])
    return {
        node
        for node in flagged
        if node.tag == "main" or (node.tag in _WRAPPER_TAGS and node in wrappers)
    }


def find_boilerplate(page: PageTree) -> set[Element]:
    """Return elements identified as boilerplate by their markup or heading, including descendants."""
    wrappers = _find_article_wrappers(
        page, _with_descendants(page, lambda element: element.marks.is_furniture)
    )

    def is_boilerplate(element: Element) -> bool:
        return (
            element.marks.is_furniture and element not in wrappers
        ) or _has_boilerplate_heading(page, element)

    return _with_descendants(page, is_boilerplate)


def find_menus(
    page: PageTree, chars: BlockTotals, link_chars: BlockTotals
) -> set[Element]:
    """Return link bars and containers with only links and an optional caption, including descendants."""
    link_counts = BlockTotals(block.links for block in page.blocks)
    title_counts = BlockTotals(block.owner.tag == "h1" for block in page.blocks)

    def is_menu(element: Element) -> bool:
        non_link_chars = chars[element] - link_chars[element]
        if element.tag == "p":
            return link_counts[element] >= LINK_BAR_LINKS and non_link_chars <= len(
                " | "
            ) * (link_counts[element] - 1)
        if (
            element.tag not in _MENU_TAGS
            or element.marks.is_content
            or (element.marks.in_article and title_counts[element])
        ):
            return False
        return (
            link_chars[element] > MENU_LINK_DENSITY * chars[element]
            and non_link_chars < CAPTION_CHARS
        )

    return _with_descendants(page, is_menu)


def find_repeated_entries(page: PageTree) -> set[Element]:
    """Return repeated entries, such as comments and teasers, including descendants.

    Entries are siblings with the same structure that each have a byline or a standalone link.
    Siblings of the title are excluded because they are items within the article.
    """
    title_counts = BlockTotals(block.owner.tag == "h1" for block in page.blocks)
    title_parents = {element.parent for element in page.elements if element.tag == "h1"}

    def is_entry_candidate(node: Element) -> bool:
        if (
            node.tag not in _ENTRY_TAGS
            or node.end - node.start < 2
            or title_counts[node]
            or node.parent in title_parents
        ):
            return False
        first = page.blocks[node.start]
        last = page.blocks[node.end - 1]
        has_byline = len(first.text) < CAPTION_CHARS and (
            first.links or first.owner.tag not in _NO_BYLINE_TAGS
        )
        return bool(has_byline) or any(
            block.link_chars == len(block.text) for block in (first, last)
        )

    structure_keys = {
        node: (node.parent, node.kind, frozenset(child.kind for child in node.children))
        for node in filter(is_entry_candidate, page.elements)
    }
    counts = Counter(structure_keys.values())
    return _with_descendants(
        page, lambda element: counts[structure_keys.get(element)] > 1
    )
