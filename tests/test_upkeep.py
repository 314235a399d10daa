"""Test compaction and purging of the stored layers using synthetic films."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmstrata.plans import queries, upkeep
from filmstrata.plans.silver import build_silver
from filmstrata.sources import folders
from filmstrata.sources.loads import StoredLoads
from filmstrata.sources.versioned import VersionStore
from tests.support import (
    assert_same_rows,
    at,
    make_bronze_df,
    make_detail_row,
    get_file_mtimes,
    film,
    frame,
    collect_sorted_rows,
    write_inputs,
)

FIRST = "2025-01-06"
SECOND = "2025-01-13"
THIRD = "2025-01-20"


@pytest.fixture
def table(spark, tmp_path) -> StoredLoads:
    """Create a bronze table with two loads of three files each and one single-file load."""
    edge_case_rows = [film(None, popularity=math.nan, title=" \r\n")] * 2
    rows = [
        film(id, sample_date=load_date)
        for id in (1, 2, 3)
        for load_date in (FIRST, SECOND)
    ]
    bronze_table = StoredLoads(spark, f"{tmp_path}/bronze")
    bronze_table.append(
        make_bronze_df(
            spark, *edge_case_rows, *rows, film(4, sample_date=THIRD)
        ).coalesce(1),
        F.nvl("id", F.lit(1)),
    )
    return bronze_table


def test_compaction_preserves_rows_and_skips_already_compact_loads(table, tmp_path):
    rows_before = table.read().toArrow()
    assert upkeep.compact(table) == [FIRST, SECOND]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert_same_rows(table.read().toArrow(), rows_before)

    mtimes_before = get_file_mtimes(tmp_path)
    assert upkeep.compact(table) == [] and get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_splits_large_file_to_approximate_target_size(spark, tmp_path):
    table = StoredLoads(spark, str(tmp_path))
    rng = random.Random(1)
    table.append(
        make_bronze_df(
            spark, *(film(7, overview=rng.randbytes(200).hex()) for _ in range(1000))
        ).coalesce(1)
    )
    upkeep.compact(table, target_bytes=100_000)
    assert all(
        50_000 < size < 150_000 for size in table.file_sizes()[FIRST]["compacted"]
    )
    assert table.read().count() == 1000


def test_compaction_interrupted_between_loads_does_not_lose_or_duplicate_rows(
    table, monkeypatch, caplog
):
    def raise_interrupt(*_):
        raise InterruptedError

    rows_before = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "remove_own_folder", raise_interrupt)
        upkeep.compact(table)
    assert_same_rows(table.read().toArrow(), rows_before)

    monkeypatch.setattr(folders, "_own_folders", set())
    assert upkeep.compact(table) == [SECOND]
    assert_same_rows(table.read().toArrow(), rows_before)
    assert len(table.replaced_folders()) == 2 and "should be deleted" in caplog.text


def test_purge_removes_films_from_all_files_and_is_idempotent(
    spark, table, tmp_path, either_path
):
    silver_store = VersionStore(spark, f"{tmp_path}/silver")
    purge_ids_df = frame(spark, "id long", [(2,), (4,), (9,)])
    silver_store.commit(build_silver(table.read()), 0)
    upkeep.compact(table)
    assert upkeep.purge_films(table, silver_store, purge_ids_df) == upkeep.PurgeResult(
        3, 6, 2, 2
    )
    stored_ids = {
        id
        for file in tmp_path.rglob("*.parquet")
        for id in pq.ParquetFile(file).read()["id"].to_pylist()
    }
    assert stored_ids == {None, 1, 3}

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        upkeep.purge_films(table, silver_store, purge_ids_df)
        == upkeep.PurgeResult(0, 6, 0, 2)
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_compaction_report(spark, tmp_path):
    next_day = at(24 * 60)
    arrivals = [film(3, arrived_at=at(0)), film(1, arrived_at=next_day)]
    arrivals += [film(None, sample_date=SECOND, arrived_at=next_day)]
    input_dir = write_inputs(
        tmp_path, movies_bronze=[film(1), film(2)], bronze_arrivals=arrivals
    )
    assert collect_sorted_rows(queries.bronze_compaction(spark, input_dir)) == [
        (FIRST, 4, 3, 3, 1),
        (SECOND, 1, 0, 1, 1),
    ]


def test_reports_after_purge_match_rebuild_without_purged_films(spark, tmp_path):
    deleted_responses = [
        make_detail_row(1, 1),
        make_detail_row(2, 1, status=404),
        make_detail_row(3, 1, status=500, minute=9),
        make_detail_row(4, 1, "{", minute=9),
    ]
    restored_responses = [
        make_detail_row(6, 2, status=404),
        make_detail_row(5, 2, minute=1),
    ]
    remaining_films = [film(2), film(3, budget=7), film(None)]
    input_dir = write_inputs(
        tmp_path / "all",
        movies_bronze=[film(1), film(1), *remaining_films],
        detail_responses=deleted_responses + restored_responses,
    )
    counts = {
        "bronze_removed": 2,
        "bronze_left": 3,
        "silver_removed": 1,
        "silver_left": 2,
    }
    expected = [
        ("purge", position, *metric)
        for position, metric in enumerate(counts.items(), 1)
    ]
    expected += collect_sorted_rows(
        queries.gold_publish(
            spark, write_inputs(tmp_path / "left", movies_bronze=remaining_films)
        )
    )
    assert collect_sorted_rows(queries.deleted_films_purge(spark, input_dir)) == sorted(
        expected
    )
