"""Test queries on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from filmstrata.registry import all_queries
from filmstrata.schemas import FILM_FIELDS
from tests.support import (
    at,
    make_detail_row,
    film,
    make_listing_row,
    make_listing_body,
    collect_sorted_rows,
    write_inputs,
)

FIRST = "2025-01-06"
SECOND = "2025-01-13"
THIRD = "2025-01-20"
MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query_name: str, *bronze_rows: dict, **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            all_queries()[query_name](
                spark, write_inputs(tmp_path, movies_bronze=bronze_rows, **tables)
            )
        )

    return run_query


def make_film_with_countries(id: int, countries: str | None, **overrides) -> dict:
    return film(id, production_countries=countries, **overrides)


def make_film_with_year(id: int, year: int, **overrides) -> dict:
    return film(id, release_date=f"{year}-01-01", **overrides)


def test_top_countries_by_films(run):
    films = [
        make_film_with_countries(1, "['Peru', 'Peru', 'peru']"),
        make_film_with_countries(2, None),
        make_film_with_countries(3, "[]"),
        make_film_with_countries(4, "['Korea, South', \"Cote d'Ivoire\"]"),
        make_film_with_countries(5, "['A', 'B', 'C', 'D', 'E']"),
        make_film_with_countries(6, "['Untitled']", title=None),
    ]
    single_film_countries = [
        '"Cote dIvoire"',
        "A",
        "B",
        "C",
        "D",
        "E",
        "Korea",
        "Other",
        "South",
    ]
    expected = [
        (1, "Peru", 2),
        *((rank, name, 1) for rank, name in enumerate(single_film_countries, 2)),
    ]
    assert run("top_countries_by_films", *films) == expected


def test_example_genres_vs_actual(run):
    films = (
        film(1, genres="['Drama', 'Drama', 'action']"),
        film(2, genres="['Horror', 'War']"),
        film(3, genres=None),
    )
    assert run("example_genres_vs_actual", *films) == [
        ("Action", 100, 33.33, 0, 0),
        ("Comedy", 80, 26.67, 0, 0),
        ("Drama", 60, 20, 2, 66.67),
        ("Horror", 40, 13.33, 1, 33.33),
        ("Sci-Fi", 20, 6.67, 0, 0),
    ]


def test_bronze_profile(run):
    rows = (
        film(None, title=""),
        film(None, title=""),
        film(1, title="nan", popularity=math.nan, adult=None),
    )
    profile = {name: stats for name, *stats in run("bronze_profile", *rows)}
    assert len(profile) == 17
    assert profile["adult"] == [1, "string", True, 3, 17, 2, 1]
    assert profile["id"] == [4, "bigint", True, 3, 17, 1, 2]
    assert profile["popularity"] == [6, "float", True, 3, 17, 3, 0]
    assert profile["title"] == [13, "string", True, 3, 17, 3, 0]


def test_silver_profile(run):
    rows = (
        film(1, adult="unknown"),
        film(1, adult="unknown"),
        film(2, genres=None),
        film(3, title=None),
    )
    profile = {name: stats for name, *stats in run("silver_profile", *rows)}
    assert len(profile) == 20
    assert profile["adult"] == [1, "boolean", 2, 20, 1, 1]
    assert profile["genres"] == [3, "array<string>", 2, 20, 1, 1]
    assert profile["year"] == [19, "int", 2, 20, 2, 0]


def test_silver_value_ranges(run):
    films = [
        film(
            1,
            runtime=2**31,
            budget=-5,
            revenue=None,
            vote_count=0,
            vote_average=0.5,
            popularity=math.nan,
        ),
        film(2, revenue=None),
        film(3, budget=999, release_date="2021-02-30"),
    ]
    [ranges] = run("silver_value_ranges", *films)
    assert ranges[:-1] == (
        90,
        90,
        -5,
        100,
        None,
        None,
        0,
        10,
        0.5,
        6.5,
        1.5,
    ) and math.isnan(ranges[-1])


def test_listing_sample(run):
    pages = [
        make_listing_row(1, 1, 1, make_listing_body([10])),
        make_listing_row(2, 2, 1, make_listing_body([]), minute=9 * MINUTES_PER_WEEK),
        make_listing_row(3, 3, 1, make_listing_body([30]), year=2021, minute=5),
        make_listing_row(4, 3, 1, make_listing_body([40, 41]), year=2021, minute=5),
        make_listing_row(5, 3, 2, make_listing_body([50]), year=2021, minute=6),
        make_listing_row(
            6, 3, 1, make_listing_body([60]), year=2021, minute=7, status=500
        ),
    ]
    expected = [
        (2020, 2, 2, at(9 * MINUTES_PER_WEEK), None, None),
        (2021, 3, 4, at(5), 40, 1),
    ]
    assert run("listing_sample", listing_pages=pages) == expected


def test_extract_yield(run):
    pages = [
        make_listing_row(1, 1, 1, make_listing_body([1, 1, 2, 3, 4, None])),
        make_listing_row(2, 2, 1, make_listing_body([4]), year=2019),
    ]
    details = [
        make_detail_row(1, 1, {"release_date": "2020-01-01"}),
        make_detail_row(2, 2, {"release_date": "2018-01-01"}),
        make_detail_row(3, 3),
    ]
    rows = run(
        "extract_yield",
        listing_pages=pages,
        detail_responses=[*details, make_detail_row(4, 4, status=404)],
    )
    assert rows == [(2019, 1, 0, 1, 0, 0), (2020, 6, 4, 4, 3, 1)]


def test_report_coverage(run):
    films = [
        make_film_with_countries(1, "[]", genres="[]", budget=0),
        make_film_with_countries(2, None, genres=None, revenue=0),
        film(3, revenue=None),
        make_film_with_year(4, 1999),
    ]
    assert run("report_coverage", *films) == [
        (1999, 1, 0, 0, 0, 0, 0, 0),
        (2020, 3, 1, 1, 2, 2, 1, 1),
    ]


def test_top_films_per_genre_year(run):
    tied_films = [film(id, revenue=100) for id in range(1, 11)]
    other_films = (
        film(11, revenue=1000, genres="['Drama', 'War', 'War']"),
        film(12, revenue=0),
        film(13, genres="[]"),
    )
    assert run("top_films_per_genre_year", *tied_films, *other_films) == [
        ("Drama", 2020, 1, 11, "film 11", 1000, 900, 50),
        *(("Drama", 2020, id + 1, id, f"film {id}", 100, 0, 5) for id in range(1, 10)),
        ("War", 2020, 1, 11, "film 11", 1000, 900, 100),
    ]


def test_budget_decile_returns(run):
    films = (
        film(20, budget=10, revenue=10),
        film(2, revenue=50),
        *map(film, [1, *range(3, 11)]),
        film(30, budget=0),
    )
    assert run("budget_decile_returns", *films) == [
        (1, 2, 10, 100, 110, 160, 1, 25),
        (2, 1, 100, 100, 100, 50, 0, -50),
        *((decile, 1, 100, 100, 100, 150, 1, 50) for decile in range(3, 11)),
    ]


def test_measure_correlations(run):
    films = [
        film(1, budget=1, revenue=1, runtime=30, popularity=math.nan),
        film(2, budget=2, revenue=3, runtime=20, popularity=None),
        film(3, budget=3, revenue=2, runtime=0),
    ]
    pairs = {(a, b): stats for a, b, *stats in run("measure_correlations", *films)}
    assert len(pairs) == 15
    assert pairs["budget", "revenue"] == [3, approx(0.5)]
    assert pairs["budget", "runtime"] == [2, approx(-1)]
    assert pairs["budget", "popularity"] == [1, None]
    assert pairs["average_vote", "budget"] == [3, None]


def test_coproduction_pairs(run):
    films = [
        make_film_with_countries(1, "['B', 'A', 'A']"),
        make_film_with_countries(2, "['A', 'B', 'C']", budget=None),
        make_film_with_countries(3, "['C']"),
        make_film_with_countries(4, "[]"),
        make_film_with_countries(5, None),
    ]
    expected = [
        ("A", "B", 2, 100, 300, 1.5),
        ("A", "C", 1, None, 150, 0.75),
        ("B", "C", 1, None, 150, 0.75),
    ]
    assert run("coproduction_pairs", *films) == expected


def test_genre_year_on_year(run):
    films = (
        make_film_with_year(1, 2000, genres="['Drama', 'Drama', 'War']"),
        make_film_with_year(2, 2000),
        make_film_with_year(3, 2002),
    )
    assert run(
        "genre_year_on_year", *films, make_film_with_year(4, 2005, genres="[]")
    ) == [
        ("Drama", 2000, 2, None, None, 2),
        ("Drama", 2001, 0, -2, -100, 2),
        ("Drama", 2002, 1, 1, None, 3),
        ("War", 2000, 1, None, None, 1),
    ]


def test_genre_release_forecast(run):
    """The 55 years in the regression have a mean of 1997 and a sum of squared deviations of 13,860."""
    annual_films = [make_film_with_year(year, year) for year in range(1960, 2025)]
    one_off_films = make_film_with_year(1, 2024, genres="['New']"), make_film_with_year(
        2, 1970, genres="['Old']"
    )
    rows = run("genre_release_forecast", *annual_films, *one_off_films)
    growth = 2 ** (27 / 13_860)
    years = (2025, 2026, 2027)
    assert rows == [
        *(("Drama", year, approx(1), approx(1)) for year in years),
        *(
            (
                "New",
                year,
                approx(2 ** (1 / 55) * growth ** (year - 1997) - 1),
                approx(growth),
            )
            for year in years
        ),
        *(("Old", year, 0, approx(1 / growth)) for year in years),
    ]


def test_release_calendar(run):
    release_dates = [
        "2020-12-31",
        "2020-03-01",
        "2021-01-01",
        "2021-02-01",
        "2021-02-28",
        "2022-1-5",
    ]
    assert run(
        "release_calendar",
        *(
            film(id, release_date=release_date)
            for id, release_date in enumerate(release_dates)
        ),
    ) == [
        (2020, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 2, "March"),
        (2021, 1, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3, "February"),
    ]


def test_language_shares_by_decade(run):
    year_languages = [
        (1990, "['Lao', 'Lao', '']"),
        (1999, "['Lao', 'lao']"),
        (1995, "[]"),
        (1995, None),
        (2000, "['Lao']"),
    ]
    films = (
        make_film_with_year(id, year, spoken_languages=languages)
        for id, (year, languages) in enumerate(year_languages)
    )
    expected = [
        (1990, "Lao", 2, 1, 100),
        (1990, "lao", 1, 0, 50),
        (2000, "Lao", 1, 1, 100),
    ]
    assert run("language_shares_by_decade", *films) == expected


def test_popularity_movers(run):
    snapshots = [
        (0, {1: 1.0, 2: 5.0, 3: 5.0, 4: 1.0, 5: None}),
        (MINUTES_PER_WEEK - 1, {1: 2.0}),
        (MINUTES_PER_WEEK, {1: 3.0, 2: 6.0004, 3: 5.0004, 5: 9.0}),
        (2 * MINUTES_PER_WEEK, {1: 2.0, 4: 9.0}),
    ]
    pages = [
        make_listing_row(
            minute,
            1,
            1,
            {
                "results": [
                    {"id": id, "popularity": p} for id, p in popularity_by_id.items()
                ]
            },
            minute=minute,
        )
        for minute, popularity_by_id in snapshots
    ]
    week_start = date(2025, 1, 13)
    assert run("popularity_movers", listing_pages=pages) == [
        (week_start, 1, 1, 3, 2, 1),
        (week_start, 2, 2, 6.0004, 5, 1),
    ]


def test_typing_losses(run):
    rows = [
        film(
            None,
            adult=" YES ",
            video=" NaN",
            release_date="2021-02-30",
            runtime=2**31,
            vote_count=-(2**31),
        ),
        film(1, adult="unknown", video=None, release_date="", runtime=None),
    ]
    assert run("typing_losses", *rows) == [
        (FIRST, "adult", 0, 0, 1, 1),
        (FIRST, "release_date", 0, 1, 0, 1),
        (FIRST, "runtime", 1, 0, 0, 1),
        (FIRST, "video", 1, 1, 0, 0),
        (FIRST, "vote_count", 0, 0, 2, 0),
    ]


def test_duplicate_id_conflicts(run):
    matching_rows = film(1, popularity=math.nan), film(
        1, popularity=math.nan, sample_date=SECOND
    )
    conflicting_rows = (
        film(2),
        film(2),
        film(2, title="film 2"),
        film(2, budget=None, overview="A plot. "),
    )
    rows = run(
        "duplicate_id_conflicts",
        *matching_rows,
        *conflicting_rows,
        film(3),
        film(None),
        film(None),
    )
    assert rows == [(1, 2, 2, 1, ""), (2, 4, 1, 3, "budget,overview,title")]


def test_list_parse_damage(run):
    films = make_film_with_countries(
        1, "['Korea, South', \"d'Or\"]", genres="nan"
    ), make_film_with_countries(2, "['Korea']", genres=None)
    assert run("list_parse_damage", *films) == [
        ("genres", "nan", 1, 0),
        ("production_countries", '"dOr"', 1, 0),
        ("production_countries", "Korea", 2, 1),
        ("production_countries", "Korea, South", 0, 1),
        ("production_countries", "South", 1, 0),
        ("production_countries", "d'Or", 0, 1),
    ]


def test_invalid_film_values(run):
    films = [
        film(1, budget=-1, revenue=-2, runtime=-3, vote_count=-4),
        film(2, popularity=math.nan, vote_average=math.nan, vote_count=0),
        make_film_with_year(3, 2025, vote_average=10.5, vote_count=0),
        make_film_with_year(
            4, 1970, budget=None, revenue=0, runtime=-(2**40), vote_average=10.0
        ),
    ]
    assert run("invalid_film_values", *films) == [
        (1, "negative_budget", -1),
        (1, "negative_revenue", -2),
        (1, "negative_runtime", -3),
        (1, "negative_total_votes", -4),
        (2, "bad_average_vote", None),
        (2, "bad_popularity", None),
        (3, "bad_average_vote", 10.5),
        (3, "vote_without_voters", 10.5),
        (3, "year_out_of_range", 2025),
    ]


def test_profit_outliers(run):
    """The third and seventh of nine sorted profits give Q1 = 0 and Q3 = 10, so the outlier bounds are -30 and 40."""
    revenues = [69, 70, 100, 105, 105, 105, 110, 140, 141, 0, None]
    films = *(
        film(id, revenue=revenue) for id, revenue in enumerate(revenues)
    ), make_film_with_year(20, 1999, revenue=9000)
    expected = [
        (0, 2020, 100, 69, -31, 0, 10, "low"),
        (8, 2020, 100, 141, 41, 0, 10, "high"),
    ]
    assert run("profit_outliers", *films) == expected


def test_detail_key_census(run):
    duplicate_row = make_detail_row(
        2, 1, {"title": None, "Title": {"inner": 1}}, minute=5
    )
    responses = [
        make_detail_row(1, 1, {"title": "null"}),
        duplicate_row,
        duplicate_row,
        make_detail_row(3, 1, {"lost": 1}, status=500),
    ]
    missing_key_rows = [
        (name, True, 0, 0, 2, None, None) for name in FILM_FIELDS if name != "title"
    ]
    observed_key_rows = [
        ("Title", False, 1, 0, 1, at(5), at(5)),
        ("title", True, 2, 1, 0, at(0), at(5)),
    ]
    assert run("detail_key_census", detail_responses=responses) == sorted(
        missing_key_rows + observed_key_rows
    )


def test_source_silver_drift(run):
    body = {
        "budget": 100,
        "release_date": "2020-05-17",
        "revenue": 150,
        "status": " RELEASED",
        "title": "FILM 1 ",
    }
    responses = [
        make_detail_row(1, 1, body),
        make_detail_row(2, 2, body | {"revenue": None}),
        make_detail_row(3, 3),
        make_detail_row(4, 4, status=404),
    ]
    assert run(
        "source_silver_drift", film(1), film(2), film(4), detail_responses=responses
    ) == [
        (1, "same", None),
        (2, "differs", "revenue,title"),
        (3, "source_only", None),
        (4, "silver_only", None),
    ]


def test_load_changes(run):
    second_load = film(1, budget=None, title="film 1", sample_date=SECOND), film(
        2, popularity=9.0, sample_date=SECOND
    )
    third_load = film(3, title=None, sample_date=THIRD), film(None, sample_date=THIRD)
    assert run(
        "load_changes",
        film(1),
        film(2),
        film(2, budget=1),
        film(3),
        *second_load,
        *third_load,
    ) == [
        (SECOND, 1, "changed", "budget,title"),
        (SECOND, 3, "removed", None),
        (THIRD, 1, "removed", None),
        (THIRD, 2, "removed", None),
        (THIRD, 3, "added", None),
    ]


def test_top_countries_as_of_loads(run):
    updates = make_film_with_countries(1, "['Peru', 'Peru']", sample_date=SECOND), film(
        1, title=None, sample_date=THIRD
    )
    assert run(
        "top_countries_as_of_loads",
        film(1),
        make_film_with_countries(2, None),
        make_film_with_countries(3, "[]"),
        *updates,
    ) == [
        (FIRST, 1, "Chad", 1),
        (FIRST, 2, "Other", 1),
        (SECOND, 1, "Peru", 2),
        (SECOND, 2, "Other", 1),
        (THIRD, 1, "Other", 1),
    ]


def test_film_name_links(run):
    valid_film = make_film_with_countries(
        1,
        "['Korea, South', '', \"d'Or\"]",
        genres="['War', 'War']",
        spoken_languages="[]",
    )
    assert run(
        "film_name_links",
        valid_film,
        make_film_with_countries(2, None, genres="nan", spoken_languages="['cut"),
    ) == [
        (1, "genres", 1, "War"),
        (1, "genres", 2, "War"),
        (1, "production_countries", 1, "Korea, South"),
        (1, "production_countries", 3, "d'Or"),
    ]
