"""Queries that run the corpus operators on full input tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm.decontamination import find_contamination
from filmstrata.llm.main_text import extract_main_text
from filmstrata.llm.phrase_fingerprints import fingerprint_documents
from filmstrata.llm.piece_encoding import encode_documents
from filmstrata.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from filmstrata.llm.simhash import group_near_duplicates
from filmstrata.llm.substring_dedup import find_repeats
from filmstrata.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from filmstrata.llm.token_counts import count_tokens, unigram_scores
from filmstrata.llm.url_filter import ALLOW, BLOCK, classify_urls
from filmstrata.llm.vocabulary import load_vocabulary

# The project's URL filtering rules, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under `URL_RULES`, and the rule that determined it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(
        read_pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~is_held_out()))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its near-duplicate component."""
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document's long repeated substrings, and hash the remaining words."""
    # Most separators are already a single space, so the pattern skips them.
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    repeats = find_repeats(read_documents(spark, data_dir))
    return repeats.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count, matched items and contamination flag."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase signature for similarity comparison with other texts."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "signature"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, keeping language and source for aggregation."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), unigram_scores(load_vocabulary())
    )
    return token_counts.select("doc_id", "lang", "source", "n_pre_tokens", "n_tokens")


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids with merge dropout, and flag whether they decode to the original text."""
    encoded = encode_documents(read_documents(spark, data_dir), load_vocabulary())
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")
