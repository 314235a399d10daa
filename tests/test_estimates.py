"""Compare sketch estimates with exact counts, using enough rows to force the sketches into estimation mode."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from filmstrata.quality import queries
from filmstrata.quality.films import PERCENTILES
from filmstrata.schemas import BRONZE_COLUMNS, MEASURES, SILVER_RENAMES
from tests.support import film, append_input_files, collect_sorted_rows, write_inputs

# Raw list strings mapped to the names they are counted under.
COUNTRIES = {"['A']": ["A"], "['A', 'B', 'A']": ["A", "B"], "[]": [], None: ["Other"]}
GENRES = {
    "['Drama']": ["Drama"],
    "['Drama', '', 'drama', 'Drama']": ["Drama", "drama"],
    None: [],
}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(3)
    unique_rows = [
        film(
            id,
            sample_date=f"2025-01-0{rng.randrange(1, 5)}",
            title=rng.choice(
                [f"Title {id}"] * 3 + [f"Common {int(rng.expovariate(0.03))}", ""]
            ),
            genres=rng.choice(list(GENRES)),
            production_countries=rng.choice(list(COUNTRIES)),
            budget=rng.choice([None, 0, -1, 1_000_000, int(rng.lognormvariate(14, 2))]),
            revenue=rng.randrange(10**10),
            popularity=rng.choice([math.nan, math.inf, rng.randrange(10**6) / 8]),
            vote_count=0,
            video=None,
        )
        for id in range(1, 40_000)
    ]
    return unique_rows + [film(0)] * 20_000 + [film(None)] * 500


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory) -> str:
    """Write the rows across multiple files to exercise sketch merging."""
    input_dir = tmp_path_factory.mktemp("estimates")
    for file_index in range(5):
        append_input_files(input_dir, movies_bronze=rows[file_index::5])
    return str(input_dir)


def test_approx_distinct_counts_are_within_tolerance(spark, rows, folder):
    exact_counts = {
        name: len({str(row[name]) for row in rows if row[name] is not None})
        for name in BRONZE_COLUMNS
    }
    assert dict(
        collect_sorted_rows(queries.approx_distinct_profile(spark, folder))
    ) == pytest.approx(exact_counts, rel=0.03)


def test_empty_table_has_no_distinct_values(spark, tmp_path):
    estimates_df = queries.approx_distinct_profile(spark, write_inputs(tmp_path))
    assert dict(collect_sorted_rows(estimates_df)) == dict.fromkeys(BRONZE_COLUMNS, 0)


def test_approx_frequent_values_are_within_tolerance(spark, rows, folder, either_path):
    exact_counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in queries.KEY_COLUMNS
        if row[name] is not None
    )
    estimates = {
        (name, value): count
        for name, value, count in collect_sorted_rows(
            queries.approx_frequent_values(spark, folder)
        )
    }
    tolerance = 0.001 * len(rows)
    assert {
        value for value, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[value] >= tolerance
        and abs(exact_counts[value] - count) <= tolerance
        for value, count in estimates.items()
    )


def test_approx_catalog_growth_is_within_tolerance(spark, rows, folder):
    ids_by_country_date = defaultdict(set)
    for row in rows:
        for country in COUNTRIES.get(row["production_countries"], ["Chad"]):
            ids_by_country_date[country, row["sample_date"]] |= {row["id"]} - {None}
    estimates = collect_sorted_rows(queries.approx_catalog_growth(spark, folder))
    assert [row[:2] for row in estimates] == sorted(ids_by_country_date)
    for country, load_date, load_count, cumulative_count in estimates:
        cumulative_ids = set().union(
            *(
                ids
                for (other_country, day), ids in ids_by_country_date.items()
                if other_country == country and day <= load_date
            )
        )
        assert (load_count, cumulative_count) == pytest.approx(
            (len(ids_by_country_date[country, load_date]), len(cumulative_ids)),
            rel=0.03,
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, rows, folder):
    values = defaultdict(list)
    for row in {row["id"]: row for row in rows if row["id"] is not None}.values():
        measures = {
            SILVER_RENAMES.get(name, name): value for name, value in row.items()
        }
        for genre in GENRES[row["genres"]]:
            for name in MEASURES:
                if 0 < (measures[name] or 0) < math.inf:
                    values[genre, name].append(measures[name])

    estimates = collect_sorted_rows(queries.approx_measure_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*key, p) for key in sorted(values) for p in PERCENTILES
    ]
    for genre, measure, percentile, film_count, value in estimates:
        sorted_values = sorted(values[genre, measure])
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.001 * film_count + 1
        assert film_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= film_count * percentile / 100
            <= max_rank + tolerance
        )
