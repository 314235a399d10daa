"""Extracts the main article text from web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a weight
that decays with distance. A container's score is the accumulated total, discounted by its link density.
The top-scoring container is selected, along with any siblings that appear to continue the article.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.columns import utf8, with_struct_fields
from filmstrata.llm.markup import HEADINGS
from filmstrata.llm.page_furniture import (
    find_repeated_entries,
    find_boilerplate,
    find_menus,
)
from filmstrata.llm.page_tree import (
    PARAGRAPH_TAGS,
    Block,
    BlockTotals,
    Element,
    PageTree,
)
from filmstrata.llm.tasks import make_row_udf

# Weights applied to a paragraph's points for its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Paragraphs shorter than this have their points scaled down proportionally.
FULL_PARAGRAPH_CHARS = 25
# Bonus for a container whose tag, role, class or id identifies it as content.
CONTENT_BONUS = 25
# When ranking containers, the multiplier for paragraphs in the same container as the title.
TITLE_FACTOR = 3
# To be included on score, a sibling must reach both this fraction of the best score and the absolute minimum.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 8
# Maximum link density for text to count as prose.
PROSE_LINK_DENSITY = 0.25
# A sibling of the article up to this length is treated as a notice if it matches the notice pattern.
MAX_NOTICE_CHARS = 300

_NOTICE_PATTERN = re.compile(
    r"©|^copyright\b|all rights reserved|\buses? cookies", re.IGNORECASE
)
_TEXT_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_INSET_TAGS = _TEXT_TAGS | {"dd", "li", "tbody", "tr"}


class _ScoredPage:
    def __init__(self, page: PageTree):
        boilerplate = find_boilerplate(page)
        self._chars = BlockTotals(
            len(block.text) * (block.owner not in boilerplate) for block in page.blocks
        )
        self._link_chars = BlockTotals(
            block.link_chars * (block.owner not in boilerplate) for block in page.blocks
        )
        excluded = boilerplate | find_menus(page, self._chars, self._link_chars)
        self._places = [
            index
            for index, block in enumerate(page.blocks)
            if block.owner not in excluded
        ]
        self._blocks = [page.blocks[index] for index in self._places]
        self._titled = {
            _find_title_container(block.owner)
            for block in self._blocks
            if block.owner.tag == "h1"
        }

        # Skip repeated entries when the page has an article. Otherwise, as in a forum, they are the content.
        entries = find_repeated_entries(page)
        non_entry_blocks = [
            block for block in self._blocks if block.owner not in entries
        ]
        has_article = self._titled and any(
            block.owner.tag == "p" for block in non_entry_blocks
        )
        self._points: dict[Element, float] = defaultdict(float)
        self._title_points: dict[Element, float] = defaultdict(float)
        for block in non_entry_blocks if has_article else self._blocks:
            self._pass_up(block)

    def _within(self, element: Element) -> range:
        """Return the index range of an element's blocks after boilerplate and menus are filtered out."""
        return range(
            bisect_left(self._places, element.start),
            bisect_left(self._places, element.end),
        )

    def _first_tag(self, element: Element) -> str:
        return self._blocks[self._within(element)[0]].owner.tag

    def _texts(self, element: Element) -> Iterator[str]:
        return (self._blocks[index].text for index in self._within(element))

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _pass_up(self, block: Block) -> None:
        text, owner = block.text, block.owner
        points = (1 + text.count(",") + min(len(text) // 100, 3)) * min(
            len(text) / FULL_PARAGRAPH_CHARS, 1
        )
        is_paragraph = owner.tag in PARAGRAPH_TAGS or (
            owner.end - owner.start == 1 and not owner.marks.is_content
        )
        container = owner.parent if is_paragraph and owner.parent else owner
        for weight, ancestor in zip(ANCESTOR_WEIGHTS, container.lineage()):
            self._points[ancestor] += weight * points
        if container in self._titled and (owner is container or owner.tag == "p"):
            self._title_points[container] += (TITLE_FACTOR - 1) * points

    def _score(self, element: Element, bonus: float = 0) -> float:
        return (self._points.get(element, 0) + bonus) * (
            1 - self._link_density(element)
        )

    def _best_container(self) -> Element:
        """Return the top-scoring container, expanded to its enclosing article or through wrappers that add no text."""

        def score_candidate(element: Element) -> float:
            return self._score(
                element,
                CONTENT_BONUS * element.marks.is_content + self._title_points[element],
            )

        best = max(self._points, key=score_candidate)
        for ancestor in best.lineage():
            if ancestor.tag == "article":
                return ancestor
        enclosing = next(
            ancestor for ancestor in best.lineage() if ancestor.tag not in _INSET_TAGS
        )
        if best not in self._titled and any(
            child.tag in PARAGRAPH_TAGS for child in enclosing.children
        ):
            best = enclosing
        while best.parent and self._chars[best.parent] == self._chars[best]:
            best = best.parent
        return best

    def _template(self, element: Element) -> list[tuple[str, str]] | None:
        """Return the (tag, classes) container path from an element's last block up to it, or None if too generic."""
        last_block = self._blocks[self._within(element)[-1]]
        path = takewhile(
            lambda node: node is not element.parent, last_block.owner.lineage()
        )
        kinds = (
            [element.kind]
            if element.tag == "section"
            else [node.kind for node in path if node.tag == "div"]
        )
        return (
            None
            if kinds in ([], [("div", "")]) or element.tag not in ("div", "section")
            else kinds
        )

    def _heads(self, best: Element, sibling: Element) -> bool:
        """Return whether a sibling supplies the title or article header that the best container lacks."""
        if (
            self._first_tag(sibling) != "h1"
            or self._first_tag(best) == "h1"
            or sibling.start > best.start
        ):
            return False
        return sibling.marks.in_article or sibling.start + 1 == best.start

    def _stands_apart(self, best: Element, sibling: Element) -> bool:
        """Return whether a sibling is link-heavy, a notice, or outside the article bounds set by markup or title."""
        is_notice = self._chars[sibling] <= MAX_NOTICE_CHARS and any(
            map(_NOTICE_PATTERN.search, self._texts(sibling))
        )
        return (
            is_notice
            or self._link_density(sibling) > PROSE_LINK_DENSITY
            or (best.tag in ("article", "main") and sibling.tag != best.tag)
            or (self._first_tag(best) == "h1" and sibling.start < best.start)
        )

    def _kept(self, best: Element) -> Iterator[Element]:
        """Yield the best container and the siblings that belong to the article, in document order."""
        template = self._template(best)
        cutoff = max(
            SIBLING_SCORE_RATIO
            * self._score(best, CONTENT_BONUS * best.marks.is_content),
            MIN_SIBLING_SCORE,
        )

        def is_continuation(sibling: Element) -> bool:
            if sibling.tag in _TEXT_TAGS:
                return True
            if sibling.tag != "article" and self._score(sibling):
                if sibling.marks.is_content or (
                    template and template == self._template(sibling)
                ):
                    return True
            starts_new_topic = (
                self._first_tag(best) == "h1" and self._first_tag(sibling) in HEADINGS
            )
            return not starts_new_topic and self._score(sibling) >= cutoff

        for sibling in filter(
            self._within, best.parent.children if best.parent else [best]
        ):
            if sibling is best or self._heads(best, sibling):
                yield sibling
            elif not self._stands_apart(best, sibling) and is_continuation(sibling):
                yield sibling

    def article(self) -> Iterator[str]:
        """Yield the text of each block in the article."""
        if self._points:
            for element in self._kept(self._best_container()):
                yield from self._texts(element)


def _find_title_container(title: Element) -> Element:
    """Return the nearest ancestor containing more than the title and its header, falling back to the title."""
    ancestors = islice(title.lineage(), 1, 1 + len(ANCESTOR_WEIGHTS))
    return next(
        (
            node
            for node in ancestors
            if node.end - node.start > 1 and node.tag not in ("header", "hgroup")
        ),
        title,
    )


def _extract_article_text(html: bytes) -> tuple[str]:
    return (
        " ".join(_ScoredPage(PageTree(html.decode("utf-8-sig", "replace"))).article()),
    )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the article from each row's `html` into `text`, and add its length in code points as `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed
    based on their markup, or else their structure and position. The article title is kept. Character references
    are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed much as in a browser,
    with no length or depth limit. Ties go to the first container. Rows are processed independently without a
    shuffle, so duplicates are preserved. Existing columns are kept, except that `text` and `n_chars` are overwritten.
    """
    text_df = with_struct_fields(
        pages_df,
        make_row_udf(_extract_article_text, "text string")(utf8("html")),
        "text string",
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))
