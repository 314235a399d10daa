"""Tests for extracting API responses to per-year CSV outputs. Malformed response bodies are synthetic."""

import pytest

from filmstrata.plans import extract
from filmstrata.plans.details import latest_details
from filmstrata.plans.listings import flatten_listings
from filmstrata.quality.responses import audit_crawls, find_missing_details
from filmstrata.schemas import FILM_FIELDS
from tests.support import (
    make_detail_row,
    make_listing_row,
    make_listing_body,
    collect_sorted_rows,
    make_input_df,
)


@pytest.fixture
def crawls(spark):
    """Crawl 1 has retries and a decreasing page count, 2 fails on page 2, 3 lacks page 2, and 4 has no page count."""
    rows = [
        make_listing_row(1, 1, 1, make_listing_body([99], 4)),
        make_listing_row(2, 1, 1, make_listing_body([10, 11], 4), minute=1),
        make_listing_row(3, 1, 1, "<html>", minute=2),
        make_listing_row(4, 1, 2, make_listing_body([], 4)),
        make_listing_row(5, 1, 3, make_listing_body([10, None], 3)),
        make_listing_row(5, 1, 3, make_listing_body([10, None], 3)),
        make_listing_row(6, 1, 4, make_listing_body([99], 4)),
        make_listing_row(7, 2, 1, make_listing_body([20], 3)),
        make_listing_row(8, 2, 2, make_listing_body([99], 3), status=429),
        make_listing_row(9, 2, 3, make_listing_body([99], 3)),
        make_listing_row(10, 3, 1, make_listing_body([30], 2)),
        make_listing_row(11, 4, 1, make_listing_body([40], None)),
        make_listing_row(12, 4, 2, make_listing_body([99], 2)),
        make_listing_row(13, 5, 1, make_listing_body([99]), year=1969),
    ]
    return make_input_df(spark, "listing_pages", rows)


@pytest.fixture
def entries(spark):
    pages = [
        make_listing_row(1, 7, 1, make_listing_body([1, 404, 2, 1]), year=2020),
        make_listing_row(2, 3, 1, make_listing_body([2]), year=2020),
        make_listing_row(3, 9, 1, make_listing_body([2, 5]), year=2022),
    ]
    return flatten_listings(make_input_df(spark, "listing_pages", pages))


@pytest.fixture
def responses(spark):
    countries = [{"name": "Côte d'Or"}, {"name": None}, {"name": "A, B"}]
    rows = [
        make_detail_row(1, 1, {"id": 1, "title": "Old"}),
        make_detail_row(
            2,
            1,
            {
                "id": 1,
                "title": ' One,\n"1" ',
                "adult": True,
                "production_countries": countries,
            },
            minute=1,
        ),
        make_detail_row(3, 1, '{"id": 1, "title": "Cut', minute=2),
        make_detail_row(
            4, 2, {"id": 22, "title": "", "release_date": "1980-01-01", "genres": None}
        ),
        make_detail_row(5, 404, status=500),
        make_detail_row(6, 404, status=404),
    ]
    return make_input_df(spark, "detail_responses", rows)


def test_flatten_listings_stops_at_end_of_pagination(crawls, either_path):
    assert collect_sorted_rows(
        flatten_listings(crawls), "crawl_id", "entry_no", "page", "id"
    ) == [
        (1, 1, 1, 10),
        (1, 2, 1, 11),
        (1, 3, 3, 10),
        (1, 4, 3, None),
        (2, 1, 1, 20),
        (3, 1, 1, 30),
        (4, 1, 1, 40),
    ]


def test_audit_flags_incomplete_crawls(crawls):
    assert collect_sorted_rows(audit_crawls(crawls).drop("release_year")) == [
        (1, 3, 4, 1, 4, 2, "complete"),
        (2, 1, 3, 1, 1, 1, "failed_page"),
        (3, 1, 2, 0, 1, 1, "missing_page"),
        (4, 1, None, 1, 1, 1, "complete"),
    ]


def test_details_use_latest_valid_response(responses):
    assert collect_sorted_rows(
        latest_details(responses, ["id", "title", "production_countries", "genres"])
    ) == [
        (1, 1, ' One,\n"1" ', ["Côte d'Or", "A, B"], []),
        (2, 22, "", [], []),
    ]


def test_films_without_details_are_listed_for_refetch(entries, responses):
    assert collect_sorted_rows(find_missing_details(entries, responses)) == [
        (5, 1, 0, None),
        (404, 1, 2, 404),
    ]


def test_writes_one_output_per_year_and_overwrites_on_rerun(
    spark, entries, responses, tmp_path
):
    records = extract.look_up_details(entries, latest_details(responses))
    output_dir = str(tmp_path)
    assert extract.write_year_outputs(records, output_dir, 2020, 2022) == {
        2022: 1,
        2021: 0,
        2020: 4,
    }
    for year in (2020, 2021, 2022):
        [part_file] = (tmp_path / "extracted" / f"movies_data_{year}.csv").glob("*.csv")
        assert part_file.read_text().startswith(",".join(FILM_FIELDS) + "\n")

    first_film = (1, ' One,\n"1" ', "True", "[\"Côte d'Or\", 'A, B']")
    second_film = (22, None, None, "[]")
    columns = ("release_year", "id", "title", "adult", "production_countries")
    expected = [
        (2020, *first_film),
        (2020, *first_film),
        (2020, *second_film),
        (2020, *second_film),
        (2022, *second_film),
    ]
    assert (
        collect_sorted_rows(extract.read_year_outputs(spark, output_dir), *columns)
        == expected
    )

    assert extract.write_year_outputs(
        records.filter("id = 1"), output_dir, 2020, 2022
    ) == {2022: 0, 2021: 0, 2020: 2}
    assert (
        collect_sorted_rows(extract.read_year_outputs(spark, output_dir), *columns)
        == expected[:2]
    )


@pytest.mark.parametrize("cap", [0, 1, 3, 100])
def test_record_limit_takes_latest_year_first(entries, responses, cap):
    all_records = [
        (1, 2022, 9, 1, 2),
        (2, 2020, 3, 1, 2),
        (3, 2020, 7, 1, 1),
        (4, 2020, 7, 3, 2),
        (5, 2020, 7, 4, 1),
    ]
    capped_df = extract.take_first_records(
        entries, latest_details(responses, ["title"]), cap
    )
    assert collect_sorted_rows(capped_df.drop("title")) == all_records[:cap]
