"""Classifies an element as boilerplate, content or neither based on its start tag."""

import re
from functools import lru_cache
from typing import NamedTuple

from filmstrata.llm.markup import HEADINGS, parse_attributes

# Boilerplate is identified by tag, ARIA role, or a keyword in a name such as a class or id.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog fieldset footer form header label menu nav noscript object
    select svg template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"""ads? | ad(box|sense|sbygoogle|slot|unit) | advert\w* | alerts? | aside | banners? | breadcrumbs?
    | (reader|user)?comment(s|area|box|form|list)? | consent | cookie\w* | copyright | discussion | disqus | foot
    | (main|page|site|top)?(footer|header) | gdpr | login | masthead | \w*menu(s|bar)? | modal
    | (main|side|sub|top)?nav(bar|igation)? | newsletter | notices? | overlay | pager | pagination | popup | promo\w*
    | recommended | related | repl(y|ies) | respond | shar(e|ing) | side(bars?)? | signup | social | sponsor\w*
    | subscri(be|ption) | (tool|top)bar | widgets?""",
    re.VERBOSE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Article keywords identify the article itself; content keywords may also match a larger container around it.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}
# Keywords of modifier classes, such as has-sidebar or comments-open, which do not identify the element's role.
_MODIFIER_WORDS = frozenset(
    "and category closed disabled enabled has no open tag with without".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementHints(NamedTuple):
    """Classification hints for an element. `in_article` is true for an article element and all its descendants."""

    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    in_article: bool = False


def _get_element_names(tag: str, attrs: dict[str, str]) -> list[str]:
    """Return an element's classes, id, itemprop, single-word ARIA label and the last word of a custom tag name.

    Heading ids are ignored because they only repeat the heading text.
    """
    label = attrs.get("aria-label", "")
    names = (
        attrs.get("class", ""),
        "" if tag in HEADINGS else attrs.get("id", ""),
        attrs.get("itemprop", ""),
    )
    return [
        *" ".join(names).split(),
        "" if " " in label else label,
        *tag.split("-")[1:][-1:],
    ]


@lru_cache(maxsize=1024)
def read_marks(tag: str, attributes: str, in_article: bool) -> ElementHints:
    """Derive classification hints from a start tag. Page headers count as boilerplate; article headers do not."""
    attrs = parse_attributes(attributes)
    names = _get_element_names(tag, attrs)
    tokenized_names = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    words = {
        word for name in tokenized_names if not name & _MODIFIER_WORDS for word in name
    }
    is_landmark = bool({tag, attrs.get("role")} & {"article", "main"})
    in_article = in_article or is_landmark or bool(words & _ARTICLE_WORDS)
    header_exemption = {"header"} if in_article or tag in HEADINGS - {"h1"} else set()
    is_hidden = (
        "hidden" in attrs or "hidden" in names or attrs.get("aria-hidden") == "true"
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS - header_exemption
        or attrs.get("role") in _BOILERPLATE_ROLES
        or any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words - header_exemption))
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    is_content = (
        (is_landmark or bool(words & _CONTENT_WORDS))
        and not is_boilerplate
        and "header" not in {tag, *words}
    )
    return ElementHints(attrs.get("class", ""), is_boilerplate, is_content, in_article)
