"""Tests comparing country PageRank scores and frequent itemsets with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from filmstrata.reports.networks import (
    ITEM_KINDS,
    mine_frequent_itemsets,
    score_country_influence,
)
from tests.support import film, make_silver_df, collect_sorted_rows, solve_pagerank


@pytest.fixture(scope="module")
def lists() -> list[dict]:
    """Generate the three list columns for each film, including duplicates, empty names, empty lists and nulls."""
    rng = random.Random(4)

    def sample_names() -> list[str] | None:
        names = rng.choices(
            ["A", "B", "a", "é", "😀", "ｚ", ""],
            [20, 8, 4, 2, 1, 1, 2],
            k=rng.randrange(4),
        )
        return None if rng.random() < 0.1 else names

    isolated_node_row = dict.fromkeys(ITEM_KINDS, ["Alone"])
    return [{column: sample_names() for column in ITEM_KINDS} for _ in range(599)] + [
        isolated_node_row
    ]


def make_films_from_lists(spark, lists: list[dict]):
    serialized_rows = (
        {column: None if names is None else str(names) for column, names in row.items()}
        for row in lists
    )
    return make_silver_df(
        spark, *(film(id, **row) for id, row in enumerate(serialized_rows))
    )


def test_country_influence_matches_reference_pagerank(spark, lists, either_path):
    country_lists = [
        sorted(set(row["production_countries"] or []) - {""}) for row in lists
    ]
    countries = sorted(set().union(*country_lists))
    edge_weights = Counter(
        pair
        for film_countries in country_lists
        for pair in combinations(film_countries, 2)
    )
    scores = solve_pagerank(countries, edge_weights)
    degrees = Counter(name for pair in edge_weights for name in pair)
    expected = [
        (name, degrees[name], pytest.approx(scores[name], rel=1e-4))
        for name in countries
    ]
    assert (
        collect_sorted_rows(
            score_country_influence(make_films_from_lists(spark, lists))
        )
        == expected
    )


@pytest.mark.parametrize("films, least", [(600, 3), (401, 3), (400, 2), (5, 2), (1, 2)])
def test_frequent_itemsets_match_brute_force(spark, lists, films, least):
    support_counts = Counter()
    for row in lists[:films]:
        items = sorted(
            {
                f"{ITEM_KINDS[column]}={name}"
                for column in row
                for name in row[column] or []
                if name
            }
        )
        support_counts.update(
            itemset
            for size in range(1, len(items) + 1)
            for itemset in combinations(items, size)
        )
    expected = sorted(
        ("|".join(itemset), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= least
    )
    assert (
        collect_sorted_rows(
            mine_frequent_itemsets(make_films_from_lists(spark, lists[:films]))
        )
        == expected
    )
