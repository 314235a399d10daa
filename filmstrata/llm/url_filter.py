"""Allow or block pages using host and path rules, without joining the pages to the rules.

Each URL generates candidate rule keys: every parent domain of its host, combined with every path prefix whose
length matches some rule's path. The candidate keys of the whole corpus form the universe of a Bloom filter
cascade, which identifies the actual rules with no false positives in a few bytes per rule. A second cascade,
built over the rules alone, distinguishes allow rules from block rules.
"""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import evaluate_once
from filmstrata.llm.bloom_cascade import build_cascade
from filmstrata.llm.columns import unique_column_name, utf8, with_struct_fields
from filmstrata.llm.tasks import make_chunk_udf
from filmstrata.sources.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

# Cascades are broadcast. For this many rules they take under 64 MB, even over a universe of 10^15 keys.
RULES_PER_CASCADE = 8_000_000

_VERDICT_SCHEMA = "rule string, verdict string"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one (key, path_length, allows) row per distinct valid rule."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    key_cols = utf8(F.concat(host, path)).alias("key"), F.length(path).alias(
        "path_length"
    )
    return valid_rules.groupBy(*key_cols).agg(
        F.bool_and(F.col("verdict") == ALLOW).alias("allows")
    )


def _candidate_keys(path_lengths: Sequence[int], max_key_length: int) -> Column:
    """Build an array of all rule keys that could match a row's `host` and `path`."""
    host, path = F.col("host"), F.col("path")
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_key_length + 1))
    )
    prefix_lengths = F.filter(
        F.lit(list(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )

    def build_domain_keys(label_count: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -label_count)
        return F.transform(
            prefix_lengths,
            lambda length: F.concat(domain, F.left(path, length)).cast("binary"),
        )

    return F.flatten(F.transform(label_counts, build_domain_keys))


def _apply_rules(df: DataFrame, rules: DataFrame, row_count: int) -> DataFrame:
    """Update `rule` and `verdict` where a match in `rules` takes precedence over the row's current rule."""
    aggregates = (
        F.count("*"),
        F.collect_set("path_length"),
        F.coalesce(F.max(F.length("key")), F.lit(0)),
    )
    rule_count, path_lengths, max_key_length = rules.agg(*aggregates).first()
    candidates = _candidate_keys(path_lengths, max_key_length)
    rule_keys = rules.select("key")
    universe = df.select(F.explode(candidates).alias("key"))
    rule_cascade = build_cascade(
        rule_keys, universe, universe_size=4 * len(path_lengths) * row_count
    )
    allow_cascade = build_cascade(
        rules.filter("allows").select("key"), rule_keys, rule_count
    )
    cascades = df.sparkSession.sparkContext.broadcast((rule_cascade, allow_cascade))

    def classify_batch(
        key_lists: pa.ListArray, current_rules: pa.Array, current_verdicts: pa.Array
    ) -> list[tuple]:
        results = list(zip(current_rules.to_pylist(), current_verdicts.to_pylist()))
        is_rule, is_allow_rule = (cascade.contains for cascade in cascades.value)
        match_indices = np.flatnonzero(is_rule(key_lists.flatten().to_pylist()))
        matched_keys = key_lists.flatten().take(match_indices).to_pylist()
        row_indices = pc.list_parent_indices(key_lists).take(match_indices).to_pylist()
        for row_index, key, is_allowed in zip(
            row_indices, matched_keys, is_allow_rule(matched_keys)
        ):
            if _precedence(key.decode()) > _precedence(results[row_index][0] or ""):
                results[row_index] = key.decode(), ALLOW if is_allowed else BLOCK
        return results

    keys_col = unique_column_name(df, "candidates")
    keyed_df = df.withColumn(keys_col, evaluate_once(candidates))
    return with_struct_fields(
        keyed_df,
        make_chunk_udf(classify_batch, _VERDICT_SCHEMA)(keys_col, "rule", "verdict"),
        _VERDICT_SCHEMA,
    ).drop(keys_col)


def _precedence(rule: str) -> tuple[int, int]:
    return len(rule), len(rule.partition("/")[0])


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the best matching `rule`, and the `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. A rule (host, path,
    verdict) matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host, then by `block`. If no rule matches, the verdict is `default`.

    A URL that is null or has no `://` gets an empty host and path and matches no rule. A null rule path matches
    every path, and rules with a missing host or unknown verdict are ignored. Rule sets larger than
    `rules_per_cascade` are applied in multiple passes. Duplicate rows are preserved, and input columns are kept
    unless an output column has the same name.
    """
    url = utf8("url").cast("string")
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    classified_df = pages.withColumns(
        {
            "host": _lower_ascii(host),
            "path": path,
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    rule_keys = materialize(_build_rule_keys(rules), "url_rules")
    num_shards = math.ceil(rule_keys.count() / rules_per_cascade)
    page_count = pages.count()
    input_df = classified_df
    for shard in range(num_shards):
        if shard:
            previous_df = input_df
            input_df = materialize(classified_df, "judged_urls")
            release(previous_df)
        classified_df = _apply_rules(
            input_df,
            rule_keys.filter(F.pmod(F.xxhash64("key"), num_shards) == shard),
            page_count,
        )
    return classified_df
