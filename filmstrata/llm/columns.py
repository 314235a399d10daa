"""Column helpers that let operators pass through extra columns with arbitrary names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Composite key for joining separately computed results back to their documents.
DOCUMENT_KEY = ("key_id", "key_hash")


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except `names`, bound to `df` to avoid ambiguous references after a join."""
    excluded_names = {name.lower() for name in names}
    return [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names.

    The struct is unpacked with a generator so that downstream filters on its fields cannot cause re-evaluation.
    """
    return df.select(
        *columns_except(df, StructType.fromDDL(schema).names), F.inline(F.array(struct))
    )


def document_key(docs: DataFrame) -> list[Column]:
    """Build a key of two longs that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    key_id, key_hash = DOCUMENT_KEY
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(0)).alias(key_id),
        F.xxhash64(docs["text"]).alias(key_hash),
    ]


def join_by_document(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to their results on `document_key`."""
    return docs.join(
        results_df,
        [
            key == results_df[name]
            for key, name in zip(document_key(docs), DOCUMENT_KEY)
        ],
        how,
    )


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Return the columns of `docs` with `text` and `n_chars` updated. Both are unchanged where the new text is null."""
    updates = {"text": text, "n_chars": F.length(text)}
    return [
        F.coalesce(updates[name], column).alias(name) if name in updates else column
        for name, column in zip(docs.columns, columns_except(docs))
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name`, which must be lowercase, until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
