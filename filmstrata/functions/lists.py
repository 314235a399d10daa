"""Lists of names, and the list text (`['Drama', 'Comedy']`) that stands for them in CSV and bronze."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The silver layer parses serialised lists by removing these characters and splitting on the separator.
LIST_PUNCTUATION = "[]'"
LIST_SEPARATOR = ", "

# Fallback country used in reports for films without a country list.
OTHER_COUNTRY = "Other"

_ITEM_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_LIST_PATTERN = rf"\A\[(?:{_ITEM_PATTERN}(?:{LIST_SEPARATOR}{_ITEM_PATTERN})*+)?\]\z"


def split_list_text(text: Column | str) -> Column:
    """Parse a serialised list using the silver layer's rules.

    This is cheap but lossy: `[]` yields one empty string, apostrophes are stripped, and names
    containing the separator are split. Use `quoted_names` for lossless parsing.
    """
    for character in LIST_PUNCTUATION:
        text = F.replace(text, F.lit(character))
    return F.split(text, LIST_SEPARATOR)


def quoted_names(text: Column) -> Column:
    """Extract the quoted names from a serialised list verbatim, or return null if it is malformed."""
    items = F.regexp_extract_all(text, F.lit(_ITEM_PATTERN), 0)
    names = F.transform(items, lambda item: item.substr(F.lit(2), F.length(item) - 2))
    return F.when(text.rlike(_LIST_PATTERN), names)


def to_list_text(names: Column | str) -> Column:
    """Serialise an array of names, double-quoting any name that contains an apostrophe."""

    def quote_name(name: Column) -> Column:
        quote = F.when(name.contains("'"), '"').otherwise("'")
        return F.concat(quote, name, quote)

    return F.concat(
        F.lit("["),
        F.concat_ws(LIST_SEPARATOR, F.transform(names, quote_name)),
        F.lit("]"),
    )


def extract_object_names(objects: Column) -> Column:
    """Extract the non-null `name` fields from an array of JSON objects. Null input yields an empty array."""
    return F.coalesce(F.array_compact(objects["name"]), F.array())


def non_empty_names(names: Column | str) -> Column:
    """Remove empty strings from an array, keeping duplicates. Null input yields an empty array."""
    return F.coalesce(F.array_remove(names, ""), F.array())


def distinct_names(names: Column | str) -> Column:
    """Return the distinct non-empty names in order of first occurrence."""
    return F.array_distinct(non_empty_names(names))


def default_if_empty(names: Column, default: str) -> Column:
    """Replace a null or empty array with `[default]`."""
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(default)))


def reported_countries(countries: Column, empty_as_other: bool = False) -> Column:
    """Return the countries a film is attributed to in the country reports.

    A null array maps to 'Other'. The silver layer parses `[]` as one empty string, so those films are
    excluded unless `empty_as_other` maps them to 'Other' too.
    """
    if empty_as_other:
        return default_if_empty(non_empty_names(countries), OTHER_COUNTRY)
    return non_empty_names(default_if_empty(countries, OTHER_COUNTRY))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
