"""Tests for the outputs of the bronze, silver and gold jobs. Malformed files are synthetic."""

import math
from datetime import date

import pytest

from filmstrata.plans import bronze, gold, history, silver
from filmstrata.quality.bronze import DROPPED_ROWS_TABLE, reconcile_loads
from filmstrata.quality.files import QUARANTINE_TABLE, validate_year_files
from filmstrata.reports import finance
from filmstrata.reports.gold import (
    count_genre_by_year,
    rank_countries_by_profit,
    rank_films,
    rank_genres,
)
from filmstrata.reports.ratings import rank_by_rating
from filmstrata.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from filmstrata.sources.csv_files import read_csv
from filmstrata.sources.tables import read_bronze, read_table
from filmstrata.sources.year_files import YearFileTable
from tests.support import (
    make_bronze_df,
    film,
    make_silver_df,
    collect_sorted_rows,
    make_input_df,
    write_inputs,
    make_year_file_row,
)


@pytest.fixture
def landed(spark):
    files = [
        make_year_file_row(
            "adult,id\nTrue,1\nTrue,1\nFalse,x\n", "a/movies_data_2020.csv"
        ),
        make_year_file_row("id\n2\n", "a/movies_data_2021.csv"),
        make_year_file_row("adult,id\nTrue,3\n", "a/movies_data_2022.csv.tmp"),
    ]
    return make_input_df(spark, "year_files", files)


def test_bronze_load_writes_parquet_and_csv_and_reports_file_outcomes(
    spark, landed, tmp_path
):
    bronze.load_year_files(YearFileTable(landed), str(tmp_path), date(2020, 1, 1))
    load = bronze.load_year_files(
        YearFileTable(landed), str(tmp_path), date(2025, 3, 31)
    )
    bronze_df = read_table(spark, str(tmp_path), bronze.BRONZE_TABLE)
    assert bronze_df.schema == BRONZE_SCHEMA
    assert collect_sorted_rows(bronze_df, "id", "sample_date") == [
        (None, "2025-03-31"),
        (1, "2025-03-31"),
        (1, "2025-03-31"),
    ]
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / bronze.COMBINED_CSV), BRONZE_SCHEMA)
    ) == collect_sorted_rows(bronze_df)
    assert collect_sorted_rows(load.sources, "outcome", "records") == [
        ("ignored", 0),
        ("loaded", 3),
        ("no_adult_column", 0),
    ]
    assert load.malformed_records == 1


def test_malformed_records_are_quarantined(spark, landed, tmp_path):
    report = validate_year_files(landed, str(tmp_path))
    assert collect_sorted_rows(report.drop("file_path")) == [
        ("ignored", 0, 0),
        ("loaded", 3, 1),
        ("no_adult_column", 0, 0),
    ]
    assert collect_sorted_rows(read_table(spark, str(tmp_path), QUARANTINE_TABLE)) == [
        ("a/movies_data_2020.csv", 3, "False,x")
    ]


def test_silver_stores_typed_columns(spark, tmp_path):
    silver.store_silver(make_bronze_df(spark, film(9)), str(tmp_path))
    silver.store_silver(
        make_bronze_df(spark, film(1, title=" UP ", adult="nan", vote_count=2**31)),
        str(tmp_path),
    )
    silver_df = read_table(spark, str(tmp_path), silver.SILVER_TABLE)
    assert tuple(silver_df.columns) == SILVER_COLUMNS
    assert {
        ("genres", "array<string>"),
        ("popularity", "float"),
        ("average_vote", "float"),
    } <= set(silver_df.dtypes)
    columns = (
        "id",
        "title",
        "adult",
        "total_votes",
        "genres",
        "release_date",
        "month_name",
        "year",
        "profit_percentage",
    )
    assert collect_sorted_rows(silver_df, *columns) == [
        (1, "up", None, None, ["Drama"], date(2020, 5, 17), "May", 2020, 50.0)
    ]


def test_silver_drops_film_with_invalid_latest_row_and_breaks_ties_on_raw_values(spark):
    films = make_silver_df(
        spark,
        film(1),
        film(1, title=None, sample_date="2025-01-13"),
        film(2, overview="b", title="A"),
        film(2, overview="a", title="Z"),
        film(3, title="   "),
        film(4, release_date="2019-1-5"),
        film(None),
    )
    assert collect_sorted_rows(films, "id", "title") == [(2, "a"), (3, "")]


def test_placeholder_strings_are_kept_unless_listed_in_null_tokens(spark):
    bronze_df = make_bronze_df(spark, film(1, title="nan"), film(2, genres="nan"))
    assert collect_sorted_rows(silver.build_silver(bronze_df), "id", "genres") == [
        (1, ["Drama"]),
        (2, ["nan"]),
    ]
    assert collect_sorted_rows(
        silver.build_silver(bronze_df, null_tokens=["nan"]), "id", "genres"
    ) == [(2, None)]


def test_all_dropped_rows_are_quarantined(spark, tmp_path):
    rows = [
        film(1),
        film(1),
        film(1),
        film(2, title=None),
        film(3, release_date="nan"),
        film(None),
        film(None),
    ]
    bronze_df = read_bronze(spark, write_inputs(tmp_path, movies_bronze=rows))
    assert collect_sorted_rows(reconcile_loads(bronze_df, str(tmp_path))) == [
        ("2025-01-06", 7, 2, 2, 1, 1, 1)
    ]
    dropped_rows = collect_sorted_rows(
        read_table(spark, str(tmp_path), DROPPED_ROWS_TABLE), "id", "outcome"
    )
    assert dropped_rows == [
        *[(None, "no_id")] * 2,
        *[(1, "superseded")] * 2,
        (2, "no_title"),
        (3, "bad_date"),
    ]


def test_reverted_value_starts_new_version(spark):
    budgets = {"2025-01-06": 1, "2025-01-13": 1, "2025-01-27": None, "2025-02-03": 1}
    bronze_df = make_bronze_df(
        spark,
        *(film(1, sample_date=day, budget=budget) for day, budget in budgets.items())
    )
    assert collect_sorted_rows(
        history.build_film_versions(bronze_df),
        "version_no",
        "valid_from",
        "valid_to",
        "budget",
    ) == [
        (1, date(2025, 1, 6), date(2025, 1, 27), 1),
        (2, date(2025, 1, 27), date(2025, 2, 3), None),
        (3, date(2025, 2, 3), None, 1),
    ]


def test_ranking_sorts_nulls_last_and_breaks_ties_by_lowest_id(spark):
    films = make_silver_df(
        spark,
        film(1, budget=None),
        film(2, budget=-5),
        film(4, budget=7),
        film(3, budget=7),
    )
    assert collect_sorted_rows(rank_films(films, "budget", k=3), "place", "title") == [
        (1, "film 3"),
        (2, "film 4"),
        (3, "film 2"),
    ]


def test_genre_shares_are_relative_to_top_genres(spark):
    counts = {
        "Action": 5,
        "Comedy": 4,
        "Drama": 3,
        "Horror": 2,
        "Sci-Fi": 1,
        "drama": 1,
    }
    films = make_silver_df(
        spark,
        film(
            1,
            genres=str([name for name, count in counts.items() for _ in range(count)]),
        ),
    )
    expected_shares = [
        ("Action", 33.33),
        ("Comedy", 26.67),
        ("Drama", 20.0),
        ("Horror", 13.33),
        ("Sci-Fi", 6.67),
    ]
    assert (
        collect_sorted_rows(rank_genres(films), "genre", "share_pct") == expected_shares
    )
    assert collect_sorted_rows(count_genre_by_year(films, "drama")) == [(2020, 1)]


def test_coproductions_count_fully_per_country_in_ranking_but_once_in_totals(spark):
    films = make_silver_df(
        spark,
        film(
            1,
            production_countries="['A', 'B']",
            genres="['X', 'Y']",
            budget=10,
            revenue=30,
        ),
        film(2, production_countries=None, budget=0, revenue=5),
        film(3, production_countries="[]", budget=1, revenue=None),
    )
    assert collect_sorted_rows(rank_countries_by_profit(films)) == [
        (1, "A", 10, 30, 20, 200.0, 1),
        (2, "B", 10, 30, 20, 200.0, 1),
        (3, "Other", 0, 5, 5, None, 1),
    ]
    expected_allocations = [
        ("A", 1, 0.5, 5.0, 15.0),
        ("B", 1, 0.5, 5.0, 15.0),
        ("Other", 2, 2.0, 1.0, 5.0),
    ]
    assert (
        collect_sorted_rows(finance.allocate_finances_by_country(films))
        == expected_allocations
    )
    assert collect_sorted_rows(
        finance.build_finance_cube(films).drop("profit_percentage")
    )[0] == (None, None, None, 3, 11, 35)


def test_single_perfect_vote_does_not_rank_first(spark):
    votes = {1: (10.0, 1), 2: (8.0, 900), 3: (3.0, 500), 4: (math.nan, 9), 5: (9.0, 0)}
    films = make_silver_df(
        spark,
        *(
            film(id, vote_average=mean, vote_count=count)
            for id, (mean, count) in votes.items()
        )
    )
    assert collect_sorted_rows(rank_by_rating(films), "place", "id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_publishes_complete_reports_and_overwrites_on_rerun(spark, tmp_path):
    gold.publish_reports(make_silver_df(spark, film(1), film(2)), str(tmp_path))
    films = make_silver_df(spark, film(3, genres="[]"))
    gold.publish_reports(films, str(tmp_path))
    for name, report_df in gold.read_reports(spark, str(tmp_path)).items():
        expected_df = gold.REPORTS[name].build(films)
        assert (report_df.dtypes, collect_sorted_rows(report_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )
