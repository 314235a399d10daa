"""Test streaming jobs with late data, duplicate rows, restarts and replayed micro-batches."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from filmstrata import cli
from filmstrata.sources.year_files import stream_landing_folder
from filmstrata.streaming.details import CurrentDetails, FetchProgress, RetryBursts
from filmstrata.streaming.job import StreamingJob, catch_up
from filmstrata.streaming.layers import BronzeIngest, LiveCounts
from filmstrata.streaming.lookups import ListingLookup
from tests.support import (
    at,
    make_detail_row,
    film,
    append_input_files,
    make_listing_row,
    opened_files,
    make_listing_body,
    collect_sorted_rows,
    make_year_file_row,
)

MINUTES_PER_DAY = 24 * 60


def backdate(file: Path, days: int) -> None:
    os.utime(file, (time.time() - days * MINUTES_PER_DAY * 60,) * 2)


class StreamingJobHarness:
    """Run a streaming job against test input and output folders, starting a new instance for each input batch."""

    def __init__(self, spark: SparkSession, kind: type[StreamingJob], base_dir: Path):
        self.inputs = base_dir / "in"
        self.output = base_dir / "out"
        self._start = lambda: kind(spark, str(self.output))

    def catch_up(self) -> StreamingJob:
        job = self._start()
        catch_up(job.follow(str(self.inputs)))
        return job

    def deliver(self, **tables: list[dict]):
        append_input_files(self.inputs, **tables)
        return self.catch_up().result()

    def deliver_old_files(self, **tables: list[dict]):
        """Process backdated input files, simulating a backlog moved in with its modification times preserved."""
        existing_paths = set(self.inputs.rglob("*"))
        append_input_files(self.inputs, **tables)
        for file in set(self.inputs.rglob("*")) - existing_paths:
            backdate(file, days=30)
        return self.catch_up().result()

    def deliver_and_crash(self, **tables: list[dict]):
        """Simulate a crash between the sink write and Spark's checkpoint commit, then restart the job."""
        checkpoint_dir = self.output / "progress"
        batch_id = len(list(checkpoint_dir.glob("commits/[0-9]*")))
        self.deliver(**tables)
        for log_name, first_deleted_id in {
            "commits": batch_id,
            "offsets": batch_id + 1,
        }.items():
            for entry in (checkpoint_dir / log_name).iterdir():
                if int(entry.name.strip(".").partition(".")[0]) >= first_deleted_id:
                    entry.unlink()
        return self.deliver()


@pytest.fixture
def deploy(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return lambda kind: StreamingJobHarness(session, kind, tmp_path)


def test_each_file_is_ingested_exactly_once(deploy):
    harness = deploy(BronzeIngest)
    harness.deliver(
        year_files=[
            make_year_file_row("adult,id\nTrue,1\nTrue,1\n"),
            make_year_file_row("id\n9\n", "b/movies_data_1.csv"),
        ]
    )
    bronze_df = harness.deliver_and_crash(
        year_files=[
            make_year_file_row(
                "id,adult\n2,no\n", "c/movies_data_2020.csv", minute=MINUTES_PER_DAY
            )
        ]
    )
    assert collect_sorted_rows(bronze_df, "id", "sample_date") == [
        (1, "2025-01-06"),
        (1, "2025-01-06"),
        (2, "2025-01-07"),
    ]


def test_landing_folder_is_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = BronzeIngest(spark, f"{tmp_path}/out")
    for year in (2020, 2021):
        (landing_dir / f"movies_data_{year}.csv").write_text(
            f"adult,id\nFalse,{year}\n"
        )
        backdate(landing_dir / f"movies_data_{year}.csv", days=30 * (year - 2020))
        catch_up(job.writer(stream_landing_folder(spark, str(landing_dir))))
    assert collect_sorted_rows(job.result(), "id") == [(2020,), (2021,)]


def test_counts_are_published_per_batch_and_retracted_on_correction(deploy):
    harness = deploy(LiveCounts)
    initial_df = harness.deliver(
        movies_bronze=[film(1)], bronze_arrivals=[film(2, production_countries=None)]
    )
    assert collect_sorted_rows(initial_df, "name", "count") == [
        ("Chad", 1),
        ("Drama", 2),
        ("May", 2),
        ("Other", 1),
    ]

    corrections = [
        film(1, title=None, sample_date="2025-02-03"),
        film(2, genres="['Late']", sample_date="2024-12-30"),
    ]
    updated_df = harness.deliver_and_crash(bronze_arrivals=corrections)
    assert collect_sorted_rows(updated_df) == [
        ("country", "Other", 1),
        ("genre", "Drama", 1),
        ("month", "May", 1),
    ]


def test_only_newer_response_restores_deleted_film(deploy):
    harness = deploy(CurrentDetails)
    harness.deliver(
        detail_responses=[
            make_detail_row(id, id, {"title": "First"}) for id in (1, 2, 3)
        ]
    )
    failures = [
        make_detail_row(4, 1, status=404, minute=10),
        make_detail_row(5, 2, status=404, minute=10),
        make_detail_row(6, 3, status=500),
    ]
    assert collect_sorted_rows(
        harness.deliver_and_crash(detail_responses=failures), "movie_id"
    ) == [(3,)]

    next_batch = [
        make_detail_row(7, 1, {"title": "Late"}, minute=5, landed=30 * MINUTES_PER_DAY),
        make_detail_row(8, 2, {"title": "Back"}, minute=20),
    ]
    assert collect_sorted_rows(
        harness.deliver(detail_responses=next_batch), "movie_id", "title"
    ) == [(2, "Back"), (3, "First")]


def test_late_responses_are_counted_once_in_their_event_time_hour(deploy):
    harness = deploy(FetchProgress)
    throttled_row = make_detail_row(2, 1, status=429, minute=60)
    harness.deliver_and_crash(
        detail_responses=[make_detail_row(1, 1, minute=59), throttled_row]
    )
    hourly_df = harness.deliver(
        detail_responses=[
            throttled_row,
            make_detail_row(3, 1, status=None, minute=0, landed=30 * MINUTES_PER_DAY),
        ]
    )
    assert collect_sorted_rows(hourly_df) == [
        (at(0), 2, 1, 0, 0, 1, 1),
        (at(60), 1, 0, 0, 1, 0, 0),
    ]


def test_rows_far_out_of_arrival_order_are_counted_once(deploy):
    harness = deploy(FetchProgress)
    harness.deliver(
        detail_responses=[
            make_detail_row(1, 1, minute=30 * MINUTES_PER_DAY),
            make_detail_row(2, 1),
        ]
    )
    hourly_df = harness.deliver_old_files(
        detail_responses=[
            make_detail_row(2, 1),
            make_detail_row(3, 1),
            make_detail_row(3, 1),
        ]
    )
    assert collect_sorted_rows(hourly_df, "hour_start", "requests") == [
        (at(0), 2),
        (at(30 * MINUTES_PER_DAY), 1),
    ]


def test_late_failure_merges_isolated_failures_despite_newer_data(deploy):
    def make_failure_rows(*minutes: int) -> list[dict]:
        return [
            make_detail_row(minute, 1, status=500, minute=minute) for minute in minutes
        ]

    harness = deploy(RetryBursts)
    harness.deliver(detail_responses=make_failure_rows(0, 10, 30 * MINUTES_PER_DAY))
    assert collect_sorted_rows(
        harness.deliver_old_files(detail_responses=make_failure_rows(0, 5))
    ) == [(1, at(0), at(10), 3, 0)]


@pytest.mark.parametrize(
    "kind, old, column, expected",
    [
        (BronzeIngest, [make_year_file_row("adult,id\nno,2\n")], "id", [2]),
        (LiveCounts, [film(2)], "name", ["Chad", "Drama", "May"]),
        (CurrentDetails, [make_detail_row(2, 2)], "movie_id", [2]),
        (
            ListingLookup,
            [make_listing_row(1, 1, 1, make_listing_body([7])), make_detail_row(2, 7)],
            "detail_request_id",
            [2],
        ),
    ],
)
def test_new_files_with_old_modification_times_are_processed(
    deploy, kind, old, column, expected
):
    harness = deploy(kind)
    harness.deliver(movies_bronze=[], **dict.fromkeys(kind.inputs, []))
    result_df = harness.deliver_old_files(
        **{name: [row] for name, row in zip(kind.inputs, old)}
    )
    assert collect_sorted_rows(result_df, column) == [(value,) for value in expected]


def test_very_late_row_does_not_scan_intervening_hours(uncoalesced, tmp_path):
    harness = StreamingJobHarness(uncoalesced, ListingLookup, tmp_path)
    hours = range(0, 800, 10)
    harness.deliver(
        listing_pages=[
            make_listing_row(hour, 1, 1, make_listing_body([7]), minute=60 * hour)
            for hour in hours
        ],
        detail_responses=[
            make_detail_row(hour, 7, minute=60 * hour + 30) for hour in hours
        ],
    )
    append_input_files(
        harness.inputs,
        detail_responses=[
            make_detail_row(1000 + hour, 7, minute=60 * hour + 1) for hour in (0, 790)
        ],
    )
    with opened_files() as opened:
        job = harness.catch_up()
    assert (
        len(opened) == 2
        and len(list(harness.output.glob("matches/snapshots/*/*.parquet"))) == 8
    )
    assert (
        collect_sorted_rows(job.result(), "wait_ms")
        == [(60_000,)] * 2 + [(1_800_000,)] * 78
    )


def test_late_failure_merges_two_bursts(deploy):
    harness = deploy(RetryBursts)
    failures = [
        make_detail_row(minute, 1, status=429, minute=minute)
        for minute in (0, 5, 15, 16, 40)
    ]
    initial_df = harness.deliver(
        detail_responses=[*failures, make_detail_row(99, 1, minute=2)]
    )
    assert collect_sorted_rows(initial_df) == [
        (1, at(0), at(5), 2, 2),
        (1, at(15), at(16), 2, 2),
    ]

    late_rows = [
        make_detail_row(10, 1, status=None, minute=10, landed=30 * MINUTES_PER_DAY),
        failures[-1],
    ]
    assert collect_sorted_rows(
        harness.deliver_and_crash(detail_responses=late_rows)
    ) == [(1, at(0), at(16), 5, 4)]


def test_listings_join_details_regardless_of_arrival_order(deploy, either_path):
    harness = deploy(ListingLookup)
    initial_df = harness.deliver(
        listing_pages=[
            make_listing_row(1, 1, 1, make_listing_body([7, 7, 8, None]), minute=50)
        ],
        detail_responses=[
            make_detail_row(20, 7, minute=110),
            make_detail_row(21, 8, minute=110.01),
            make_detail_row(22, 9, minute=200),
        ],
    )
    assert collect_sorted_rows(initial_df) == [
        (1, 7, 20, 3_600_000),
        (1, 8, None, None),
    ]

    updated_df = harness.deliver_and_crash(
        listing_pages=[
            make_listing_row(
                2, 1, 2, make_listing_body([9]), minute=170, landed=30 * MINUTES_PER_DAY
            )
        ],
        detail_responses=[
            make_detail_row(23, 7, minute=61, landed=30 * MINUTES_PER_DAY),
            make_detail_row(24, 8, minute=49, landed=30 * MINUTES_PER_DAY),
        ],
    )
    assert collect_sorted_rows(updated_df) == [
        (1, 7, 23, 660_000),
        (1, 8, None, None),
        (2, 9, 22, 1_800_000),
    ]


def test_cli_processes_backlog_in_micro_batches(spark, tmp_path):
    for request_id in (1, 2):
        append_input_files(
            tmp_path / "in", detail_responses=[make_detail_row(request_id, 1)]
        )
    cli.main(
        f"stream fetch_progress --input {tmp_path}/in --output {tmp_path}/out --files-per-batch 1".split()
    )
    assert collect_sorted_rows(
        FetchProgress(spark, f"{tmp_path}/out").result(), "requests"
    ) == [(2,)]
    assert (tmp_path / "out" / "hours" / "version=1").exists()
