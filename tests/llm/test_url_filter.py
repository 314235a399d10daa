import pytest
from pyspark.sql import functions as F

from filmstrata.llm import bloom_cascade
from filmstrata.llm.queries import url_verdicts
from filmstrata.llm.url_filter import classify_urls
from tests.llm.corpus import sort_rows, run_corpus_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    collect_sorted_rows,
)

# Synthetic rules and URLs.
RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.net", "/en/é", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/xy", "block"),
    ("any.test", None, "block"),
    (None, "/", "block"),
    ("test", "/", None),
]
EXPECTED_VERDICTS = [
    (
        "https://WWW.Example.NET/en/1?q=/de/#x",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en/éé", "example.net", "/en/éé", "example.net/en/é", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://É.test/http://a.net/", "É.test", "/http://a.net/", None, "allow"),
    ("http://both.test/", "both.test", "/", "both.test/", "block"),
    ("http://a.tie.test/xy", "a.tie.test", "/xy", "a.tie.test/", "allow"),
    ("http://any.test", "any.test", "", "any.test", "block"),
    ("x://" + "a." * 50_000 + "net/\n", "a." * 50_000 + "net", "/\n", "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rules):
    return frame(spark, "host string, path string, verdict string", rules)


def test_bloom_cascade_is_exact_on_its_universe(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "FEW_KEYS", 100)
    key_col = F.col("id").cast("string").cast("binary").alias("key")
    members_df = spark.range(0, 24_000, 20).select(key_col)
    universe_df = spark.range(20_000).select(key_col)
    cascade = bloom_cascade.build_cascade(
        members_df, universe_df.union(universe_df), 20_000
    )
    numbers = [*range(20_000), *range(20_000, 24_000, 20)]
    assert cascade.contains([b"%d" % number for number in numbers]).tolist() == [
        number % 20 == 0 for number in numbers
    ]
    assert len(cascade.filters) > 2
    assert sum(level.words.nbytes for level in cascade.filters) < 3 * 1200


@pytest.mark.parametrize("rules_per_cascade", [100, 4])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    pages_df = with_conflicting_columns(
        frame(spark, "url string", [row[:1] for row in EXPECTED_VERDICTS]),
        "host",
        "rule",
        "key",
        "candidates",
    )
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, RULES), rules_per_cascade=rules_per_cascade
    )
    rows = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict", "candidates"
    )
    assert sort_rows(rows) == sort_rows((*row, "clash") for row in EXPECTED_VERDICTS)


def test_handles_empty_rules_or_pages(spark):
    pages_df = frame(spark, "url string", [("http://a.net/",)])
    assert collect_sorted_rows(
        classify_urls(pages_df, make_rules_df(spark, []), default="block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
    assert (
        classify_urls(pages_df.limit(0), make_rules_df(spark, RULES[:1])).count() == 0
    )


def test_sample_pages_match_sql_without_exchange(spark, data_dir):
    result_df = url_verdicts(spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_corpus_sql("url_verdicts", data_dir))
    assert "Exchange" not in get_executed_plan(result_df)
