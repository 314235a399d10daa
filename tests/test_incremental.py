"""Tests that incrementally updated tables match a full rebuild."""

import math
import random

from filmstrata.plans import incremental
from filmstrata.plans.arrivals import BronzeTable
from filmstrata.reports.gold import rank_countries_by_profit
from filmstrata.sources.tables import flatten
from tests.awkward_catalogue import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    film,
    make_silver_df,
    collect_sorted_rows,
)

LATER, LATEST = "2025-01-13", "2025-01-20"


def test_bronze_merge_is_idempotent_and_partitions_by_sample_date(
    spark, tmp_path, either_path
):
    null_and_nan_row = film(None, popularity=math.nan, title=None)
    table = BronzeTable(spark, str(tmp_path))
    table.append(make_bronze_df(spark, film(1), film(1), null_and_nan_row))
    incoming_df = make_bronze_df(
        spark,
        film(1),
        null_and_nan_row,
        film(1, title="Film 1 "),
        *[film(2, sample_date=LATER)] * 2,
    )
    assert collect_sorted_rows(table.merge(incoming_df)) == [
        ("2025-01-06", 3, 1, 4),
        (LATER, 0, 1, 1),
    ]
    assert sorted(path.name for path in tmp_path.glob("*=*")) == [
        "sample_date=2025-01-06",
        f"sample_date={LATER}",
    ]

    files = set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(table.merge(incoming_df)) == [
        ("2025-01-06", 4, 0, 4),
        (LATER, 1, 0, 1),
    ]
    assert set(tmp_path.rglob("*.parquet")) == files


def test_late_arriving_row_does_not_restore_deleted_film(spark, tmp_path):
    table = incremental.SilverTable(spark, str(tmp_path))
    table.merge(make_bronze_df(spark, film(1), film(2)))
    table.merge(make_bronze_df(spark, film(1, title=None, sample_date=LATEST)))
    table.merge(make_bronze_df(spark, film(1, sample_date=LATER)))
    assert collect_sorted_rows(table.films(), "id") == [(2,)]


def test_silver_merge_breaks_ties_on_raw_values(spark, tmp_path):
    table = incremental.SilverTable(spark, str(tmp_path))
    table.merge(
        make_bronze_df(
            spark, film(1, adult="no", budget=1), film(2, adult="False", budget=2)
        )
    )
    table.merge(
        make_bronze_df(
            spark, film(1, adult="True", budget=2), film(2, adult="false", budget=1)
        )
    )
    assert collect_sorted_rows(table.films(), "id", "budget") == [(1, 1), (2, 1)]


def test_totals_refresh_retracts_superseded_rows(spark, tmp_path):
    table = incremental.SilverTable(spark, f"{tmp_path}/silver")
    totals = incremental.country_totals(spark, f"{tmp_path}/totals")
    corrections = [
        film(1, budget=None, sample_date=LATER),
        film(2, release_date="nan", sample_date=LATER),
    ]
    for batch in (
        [film(1), film(2, production_countries="['Peru']")],
        corrections,
        corrections,
    ):
        table.merge(make_bronze_df(spark, *batch))
        totals.refresh(table)
    assert collect_sorted_rows(incremental.country_finance(totals.read())) == [
        ("Chad", None, 150, None, None, 1)
    ]
    assert table.film_changes_after(1).isEmpty()


def test_arbitrary_batches_match_full_rebuild(spark, tmp_path):
    rows = generate_edge_case_tables(seed=2)["movies_bronze"]
    random.Random(2).shuffle(rows)
    for batch, should_refresh in [
        (rows[:200], True),
        (rows[150:500], False),
        ([], False),
        (rows[400:], True),
    ]:
        table = incremental.SilverTable(spark, f"{tmp_path}/silver")
        totals = incremental.country_totals(spark, f"{tmp_path}/totals")
        table.merge(make_bronze_df(spark, *batch))
        if should_refresh:
            totals.refresh(table)

    films = make_silver_df(spark, *rows)
    assert_same_rows(flatten(table.films()).toArrow(), flatten(films).toArrow())
    rebuilt_df = rank_countries_by_profit(films, k=1000).drop("place")
    assert_same_rows(
        incremental.country_finance(totals.read()).toArrow(), rebuilt_df.toArrow()
    )
