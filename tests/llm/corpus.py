"""Helpers for generating synthetic test corpora and running the DuckDB reference queries."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.crosscheck import load_sql
from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É\u00a0é 梦🎬\x00 \u2581mark",
    "  spaced\x0b\x0cout  ",
    "x",
]


def generate_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def sentences(seed: int, words: int) -> str:
    """Generate prose-like text from random syllables."""
    rng = random.Random(seed)
    syllables = "an be co de en fa gi ho in la me no or pa re si th ul ve".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in random_words
    ).capitalize()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    tokens = sentences(seed, words).split()
    return [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " | ".join(tokens),
        " ".join(tokens[:1] * words),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "a.b")})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their repr, giving a deterministic order regardless of value types."""
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_sql(name)).to_arrow_table()
