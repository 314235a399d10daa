"""Loading from a landing folder. The broken files are made up for the tests."""

import csv
import io
from datetime import date

import pytest

from filmstrata.plans import bronze, extract
from filmstrata.plans.details import latest_details
from filmstrata.plans.listings import flatten_listings
from filmstrata.schemas import FILM_FIELDS
from filmstrata.sources import landing
from filmstrata.sources.landing import LandingFolder
from filmstrata.sources.tables import (
    read_detail_responses,
    read_listing_pages,
    read_year_files,
)
from filmstrata.sources.year_files import YearFileTable
from tests.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    collect_sorted_rows,
    make_input_df,
    make_year_file_row,
)

RUN_DATE = date(2025, 3, 31)


def write_files(folder, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_files_on_disk_follow_the_same_rules_as_rows_of_files(
    spark, data_dir, tmp_path
):
    files = dict(
        collect_sorted_rows(read_year_files(spark, data_dir), "file_path", "csv_text")
    )
    for line_end in ("\n", "\r\n"):
        text = io.StringIO()
        records = [
            (cell, id, cell[::-1])
            for id, cell in enumerate([*EDGE_CASE_TEXTS, 'long, "plot"\n' * 50_000])
        ]
        csv.writer(text, lineterminator=line_end).writerows(
            [("title", "id", "adult"), *records]
        )
        files[f"{len(line_end)}/movies_data_1.csv"] = text.getvalue()
    files["odd/movies_data_1.csv"] = (
        "\n \t\nid,adult,runtime\n1,True,97.0\n\n \n2,True\n3,True,5,more\n4,,long\n,,\n"
    )

    on_disk = LandingFolder(spark, write_files(tmp_path, files))
    as_rows = YearFileTable(
        make_input_df(
            spark,
            "year_files",
            [make_year_file_row(text, path) for path, text in files.items()],
        )
    )
    assert collect_sorted_rows(on_disk.outcomes()) == collect_sorted_rows(
        as_rows.outcomes()
    )
    assert_same_rows(on_disk.records().toArrow(), as_rows.records().toArrow())


def test_the_extract_loads_from_its_folder_as_it_does_within_a_run(
    spark, data_dir, tmp_path
):
    entries = flatten_listings(read_listing_pages(spark, data_dir))
    records = extract.look_up_details(
        entries, latest_details(read_detail_responses(spark, data_dir))
    )
    counts = extract.write_year_outputs(records, str(tmp_path), 2015, 2024)
    load = bronze.load_year_files(
        LandingFolder(spark, f"{tmp_path}/extracted"), f"{tmp_path}/load", RUN_DATE
    )
    assert_same_rows(
        load.rows.toArrow(),
        bronze.load_extract(spark, str(tmp_path), RUN_DATE).toArrow(),
    )
    reported = dict(collect_sorted_rows(load.sources, "source_path", "records"))
    assert reported == {
        f"movies_data_{year}.csv": count for year, count in counts.items()
    }


def test_stray_and_unreadable_files_are_reported_and_the_rest_is_loaded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        landing._LINE_OPTIONS, "mapreduce.input.linerecordreader.line.maxlength", 2**20
    )
    files = {
        "a b+[1]%20é/movies_data_1.csv": "\ufeffadult,id\r\nTrue,1\r\nTrue,1\r\nTrue,\r\n",
        "movies_data_2.csv/part-0.csv": "adult,id\nTrue,2\n",
        "movies_data_2.csv/part-1.csv": "id,adult\n3,True",
        "movies_data_2.csv/part-2.csv": "",
        "movies_data_2.csv/_SUCCESS": "",
        "movies_data_3.csv/part-0.csv": "adult,id\nTrue,4\n",
        "movies_data_3.csv/part-1.csv": 'adult,id\n"cut',
        "movies_data_4.csv": b"adult,id\n\xff\xfe,5\n",
        "movies_data_5.csv": "",
        "movies_data_6.csv": "adult,id\nTrue,6\n",
        "stray.bin": "",
    }
    folder = write_files(tmp_path / "landing", files)
    for sparse, size in {"stray.bin": 2**31 + 1, "movies_data_6.csv": 2**22}.items():
        with open(f"{folder}/{sparse}", "ab") as file:
            file.truncate(size)

    load = bronze.load_year_files(LandingFolder(spark, folder), str(tmp_path), RUN_DATE)
    assert collect_sorted_rows(load.sources.drop("malformed_records")) == [
        ("a b+[1]%20é/movies_data_1.csv", "loaded", 3, 1),
        ("movies_data_2.csv", "loaded", 2, 2),
        ("movies_data_3.csv", "open_quote", 0, 0),
        ("movies_data_4.csv", "unreadable", 0, 0),
        ("movies_data_5.csv", "empty", 0, 0),
        ("movies_data_6.csv", "unreadable", 0, 0),
        ("stray.bin", "ignored", 0, 0),
    ]
    assert collect_sorted_rows(load.rows, "id", "adult") == [
        (id, "True") for id in (None, 1, 1, 2, 3)
    ]


def test_an_empty_folder_has_no_sources(spark, tmp_path):
    sources = LandingFolder(spark, str(tmp_path))
    assert (
        collect_sorted_rows(sources.outcomes())
        == collect_sorted_rows(sources.records(), *FILM_FIELDS)
        == []
    )


def test_many_small_files_share_a_few_tasks(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {f"{id}/movies_data_1.csv": f"adult,id\nTrue,{id}\n" for id in range(1000)},
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", folder)
    try:
        assert collect_sorted_rows(LandingFolder(spark, folder).records(), "id") == [
            (id,) for id in range(1000)
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(folder)
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stages)
            if stage
        )
        < 1000
    )


def test_large_files_follow_the_same_rules_as_rows_of_files(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "SMALL_FILE_BYTES", -1)
    test_files_on_disk_follow_the_same_rules_as_rows_of_files(spark, data_dir, tmp_path)


@pytest.mark.parametrize("limit", [-1, 15])
def test_large_files_are_reported_like_small_ones_also_within_a_source(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(landing, "SMALL_FILE_BYTES", limit)
    test_stray_and_unreadable_files_are_reported_and_the_rest_is_loaded(
        spark, tmp_path, monkeypatch
    )


def test_a_failing_checksum_makes_a_year_file_unreadable_and_is_not_met_in_a_stray(
    spark, tmp_path, monkeypatch
):
    def outcomes(name: str) -> list[tuple]:
        files = {name: "adult,id\nTrue,1\n", f".{name}.crc": b"crc\0\0\0\2\0\0\0\0\0"}
        return collect_sorted_rows(
            LandingFolder(spark, write_files(tmp_path / name[:5], files)).outcomes()
        )

    assert outcomes("movies_data_1.csv") == [("movies_data_1.csv", "unreadable")]
    monkeypatch.setattr(landing, "_SKIP_FAILURES", {})
    assert outcomes("stray.csv") == [("stray.csv", "ignored")]
