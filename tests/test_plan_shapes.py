"""Test the physical plan properties that determine performance on large tables."""

import re

import pytest

from filmstrata.operators import skew
from filmstrata.plans import extract, gold, incremental, silver
from filmstrata.quality.bronze import dropped_rows
from filmstrata.registry import all_queries
from filmstrata.sources import file_ranges
from filmstrata.sources.tables import read_bronze, read_year_files
from filmstrata.sources.versioned import KeyedTable
from filmstrata.sources.year_files import parse_records
from tests.support import (
    make_bronze_df,
    film,
    opened_files,
    get_executed_plan,
    collect_sorted_rows,
)

# The JVM interprets larger methods instead of JIT-compiling them, which makes a stage several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_silver_uses_single_shuffle_with_partial_aggregation(uncoalesced, data_dir):
    plan = get_executed_plan(silver.read_films(uncoalesced, data_dir))
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan and "PushedFilters: [IsNotNull(id)]" in plan


def test_reports_on_stored_silver_prune_unused_columns(spark, data_dir, tmp_path):
    films_df = silver.store_silver(read_bronze(spark, data_dir), str(tmp_path))
    for name, report in gold.REPORTS.items():
        [scanned_columns] = re.findall(
            r"FileScan parquet \[(.*?)\]", get_executed_plan(report.build(films_df))
        )
        assert (
            len(scanned_columns.split(",")) <= 5 and "overview" not in scanned_columns
        ), name


@pytest.mark.parametrize(
    "name",
    [
        "listing_entries",
        "crawl_completeness",
        "detail_records",
        "detail_key_census",
        "top_rated_by_genre",
    ],
)
def test_input_is_scanned_and_parsed_once(uncoalesced, data_dir, name):
    plan = get_executed_plan(all_queries()[name](uncoalesced, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("from_json") <= 1


def test_year_file_parsing_avoids_shuffle_and_fits_jit_limit(spark, data_dir, capsys):
    records_df = parse_records(read_year_files(spark, data_dir))
    assert count_shuffles(get_executed_plan(records_df)) == 0
    records_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_reconciliation_shuffles_bronze_once_and_avoids_shuffling_hot_key_rows(
    uncoalesced, data_dir, monkeypatch
):
    bronze_df = read_bronze(uncoalesced, data_dir)
    assert count_shuffles(get_executed_plan(dropped_rows(bronze_df))) == 1
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    plan = get_executed_plan(dropped_rows(bronze_df))
    assert (
        count_shuffles(plan) == 2
        and "partial_max_by" in plan
        and "SortMergeJoin" not in plan
    )


def test_sort_input_stays_near_cap_when_latest_year_far_exceeds_it(spark, either_path):
    year_expr = "IF(id < 50000, 2024, 2023) AS release_year"
    entries_df = spark.range(60_000).selectExpr(
        year_expr, "id DIV 40 AS crawl_id", "id % 40 AS entry_no", "id % 1000 AS id"
    )
    details_df = spark.range(0, 1000, 2).toDF("movie_id")
    assert (
        extract.select_crawls_up_to_cap(entries_df, details_df, cap=250).count() == 260
    )


def test_single_film_merge_skips_unaffected_files(uncoalesced, tmp_path):
    table = incremental.SilverTable(uncoalesced, str(tmp_path))
    table.merge(make_bronze_df(uncoalesced, *map(film, range(400))))
    table.merge(
        make_bronze_df(uncoalesced, *(film(id, budget=200) for id in range(0, 400, 2)))
    )
    assert len(table.films().inputFiles()) == 16

    with opened_files() as opened:
        table.merge(make_bronze_df(uncoalesced, film(120, budget=300)))
    assert len(opened) == 2
    assert collect_sorted_rows(
        table.film_changes_after(1), "id", "budget", "weight"
    ) == [(120, 200, -1), (120, 300, 1)]


def test_late_rows_and_new_films_do_not_read_full_snapshot_rows(uncoalesced, tmp_path):
    table = incremental.SilverTable(uncoalesced, str(tmp_path))
    table.merge(
        make_bronze_df(
            uncoalesced,
            *(film(id, sample_date="2025-01-13") for id in range(0, 400, 2)),
        )
    )

    def count_snapshot_files_read(*batch) -> int:
        return sum(
            "/snapshots/" in path
            for path in table.rivals(make_bronze_df(uncoalesced, *batch)).inputFiles()
        )

    late_or_new_rows = [film(id) for id in range(400)]
    assert count_snapshot_files_read(*late_or_new_rows) == 0
    assert (
        count_snapshot_files_read(
            *late_or_new_rows, film(120, sample_date="2025-01-13")
        )
        == 1
    )


def test_sparse_key_lookup_decodes_only_matching_parquet_pages(
    uncoalesced, tmp_path, monkeypatch
):
    uncoalesced.conf.set("parquet.page.row.count.limit", "500")
    table = KeyedTable(uncoalesced, str(tmp_path), ["id"])
    table.commit(uncoalesced.range(80_000))
    batch_df = uncoalesced.range(5_000, 80_000, 10_000)

    matched_df = table.read(touching=batch_df)
    assert sorted(matched_df.collect()) == batch_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 8 * 500

    monkeypatch.setattr(file_ranges, "PUSHED_STRETCHES", 3)
    assert sorted(table.read(touching=batch_df).collect()) == batch_df.collect()


def test_updated_table_is_read_without_shuffle(uncoalesced, tmp_path):
    table = incremental.SilverTable(uncoalesced, str(tmp_path))
    table.merge(make_bronze_df(uncoalesced, film(1), film(2)))
    table.merge(make_bronze_df(uncoalesced, film(1, sample_date="2025-01-13")))
    assert count_shuffles(get_executed_plan(table.films())) == 0
