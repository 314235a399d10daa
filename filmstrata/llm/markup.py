"""A lenient HTML tokenizer that runs in linear time on any input."""

import re
from collections.abc import Iterator
from html import unescape

# Block elements start a new text block; void elements never have content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES_PATTERN = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP_PATTERN = re.compile(
    rf"""< (?: !-- (?: -?> | .*? (?: --!?> | \Z) )
             | (script|style|title|textarea|iframe|noembed|noframes) (?=[\s/>]) {_ATTRIBUTES_PATTERN} (?<!/)>
               (.*?) (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z)
             | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) >?
             | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

TEXT, OPEN, CLOSE, RAW = range(4)


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield (kind, tag, value) tokens in document order, skipping comments and declarations.

    For TEXT, the value is the text with character references decoded. For OPEN, it is the unparsed attributes.
    RAW covers a whole raw-text element, such as a script or title, and its value is the element's content.
    """
    parts = iter([None] * _MARKUP_PATTERN.groups + _MARKUP_PATTERN.split(html))
    for raw_tag, content, closing_slash, tag, attributes, text in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1)
    ):
        if tag:
            yield CLOSE if closing_slash else OPEN, tag.lower(), attributes
        elif raw_tag:
            yield RAW, raw_tag.lower(), content
        if text:
            yield TEXT, "", _decode_references(text)


def _decode_references(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit and are invalid anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {
        name.lower(): _decode_references(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return " ".join(text.split())


def to_plain_text(content: str) -> str:
    """Decode character references and collapse whitespace in a RAW element's content."""
    return collapse_whitespace(_decode_references(content))
