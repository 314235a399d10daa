"""Test file I/O, response body parsing and stored tables. All malformed input is synthetic."""

import csv
import io
import math
from itertools import cycle
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmstrata.schemas import detail_body_schema
from filmstrata.sources import csv_files, folders, scratch, versioned
from filmstrata.sources.deliveries import split_by_arrival
from filmstrata.sources.landing import LandingFolder
from filmstrata.sources.responses import parse_bodies
from filmstrata.sources.versioned import KeyedTable, VersionStore
from filmstrata.sources.year_files import parse_records, with_outcome
from tests.awkward_catalogue import MALFORMED_BODIES
from tests.support import (
    EDGE_CASE_TEXTS,
    at,
    make_detail_row,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
    make_input_df,
    make_year_file_row,
)


def make_year_file_df(spark, text: str):
    return make_input_df(spark, "year_files", [make_year_file_row(text)])


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 100)
    rows = sorted((text, text[::-1], text) for text in EDGE_CASE_TEXTS)
    df = frame(spark, "first string, middle string, last string", rows)
    path = csv_files.write_csv(df, str(tmp_path), "texts")
    assert collect_sorted_rows(csv_files.read_csv(spark, path, df.schema)) == rows

    parts = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in Path(path).glob("*.csv")
    ]
    assert all(header == df.columns for header, *_ in parts)
    assert sorted(tuple(record) for _, *records in parts for record in records) == rows


def test_csv_writes_missing_values_as_empty_fields_and_overwrites_output(
    spark, tmp_path
):
    schema = "id long, text string, score float"
    csv_files.write_csv(frame(spark, schema, [(0, "old", 1.0)]), str(tmp_path), "out")
    df = frame(
        spark, schema, [(1, "", math.nan), (None, None, None), (3, "nan", 0.5)]
    ).coalesce(1)
    path = csv_files.write_csv(df, str(tmp_path), "out")
    assert [part.read_text() for part in Path(path).glob("*.csv")] == [
        "id,text,score\n1,,\n,,\n3,nan,0.5\n"
    ]
    assert collect_sorted_rows(csv_files.read_csv(spark, path, df.schema)) == [
        (None,) * 3,
        (1, None, None),
        (3, "nan", 0.5),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_year_file_parser_reads_stdlib_csv_output(spark, quoting):
    records = [
        (text, id, text[::-1], text)
        for id, text in enumerate([*EDGE_CASE_TEXTS, 'long, "plot"\n' * 50_000])
    ]
    text = io.StringIO()
    csv.writer(text, quoting=quoting).writerows(
        [("title", "id", "adult", "overview"), *records]
    )
    parsed_df = parse_records(make_year_file_df(spark, text.getvalue()))
    assert collect_sorted_rows(
        parsed_df, "title", "id", "adult", "overview", "malformed"
    ) == sorted((*r, False) for r in records)


def test_malformed_records_are_partially_parsed_and_flagged(spark):
    text = (
        "id,adult,runtime\n1,True,97.0\n\n2,True\n3,True,5,surplus\n4,None,long\n,,\n"
    )
    assert collect_sorted_rows(
        parse_records(make_year_file_df(spark, text)),
        "record_no",
        "id",
        "adult",
        "runtime",
        "malformed",
    ) == [
        (1, 1, "True", 97, False),
        (2, 2, "True", None, True),
        (3, 3, "True", 5, True),
        (4, 4, "None", None, True),
        (5, None, None, None, False),
    ]


def test_file_outcome_reports_first_applicable_skip_reason(spark):
    cases = {
        "a/movies_data_2020.csv": ("adult\nTrue\n", "loaded"),
        "b/Movies_data_2020.csv": ("", "ignored"),
        "c/movies_data_2020.csv/part.tmp": ("adult\nTrue\n", "ignored"),
        "d/movies_data_2020.csv": (" \n\t\n", "empty"),
        "e/movies_data_2020.csv": ('id,title\n1,"cut', "no_adult_column"),
        "f/movies_data_2020.csv": ('adult,title\nTrue,"cut ""here""', "open_quote"),
    }
    files_df = make_input_df(
        spark,
        "year_files",
        [make_year_file_row(text, path) for path, (text, _) in cases.items()],
    )
    assert collect_sorted_rows(with_outcome(files_df), "file_path", "outcome") == [
        (path, outcome) for path, (_, outcome) in cases.items()
    ]


def test_landing_folder_discovers_files_recursively(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "movies_data_1999.csv").write_text(
        "adult,title\r\nTrue,Één\r\n", encoding="utf-8-sig"
    )
    (tmp_path / "deep" / "movies_data_1999.csv").write_text("title,adult\nTwo,False\n")
    (tmp_path / "notes.txt").write_text("adult,title\nTrue,Stray\n")
    records_df = LandingFolder(spark, str(tmp_path)).records()
    assert collect_sorted_rows(records_df, "adult", "title") == [
        ("False", "Two"),
        ("True", "Één"),
    ]


def test_only_complete_json_objects_with_status_200_are_usable(spark):
    valid_bodies = [
        "{}",
        ' \n{"id": 1, "more": {"id": 2}}\n',
        '{"id": "of another type"}',
        '{"_closed": false}',
    ]
    invalid_bodies = [
        *MALFORMED_BODIES,
        "{},{}",
        '{"id": 1}]',
        '{"id": 1,}',
        '{"id": NaN}',
        '"text"',
        '{"more": [1, }',
    ]
    rows = [
        make_detail_row(i, 1, body)
        for i, body in enumerate(valid_bodies + invalid_bodies)
    ]
    rows += [make_detail_row(98, 1, status=404), make_detail_row(99, 1, status=None)]
    parsed_df = parse_bodies(
        make_input_df(spark, "detail_responses", rows), detail_body_schema("id")
    )
    assert collect_sorted_rows(parsed_df.filter("usable"), "request_id", "body.id") == [
        (0, None),
        (1, 1),
        (2, None),
        (3, None),
    ]
    assert parsed_df.filter("NOT usable").count() == len(invalid_bodies) + 2


def test_split_by_arrival_returns_ordered_batches_covering_all_rows(spark):
    rows = [(at(minute // 10), minute) for minute in range(100)]
    batches = [
        collect_sorted_rows(batch)
        for batch in split_by_arrival(
            frame(spark, "time timestamp, n long", rows), "time", 3
        )
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == rows


def test_scratch_tables_are_written_to_shared_checkpoint_folder(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_tables_on_exit_unless_kept(spark):
    def is_stored(files: list[str]) -> bool:
        return folders.exists(spark, files[0])

    with scratch.scratch_scope():
        with scratch.scratch_scope() as keep:
            intermediate, result = scratch.materialize_all(
                step=spark.range(3), result=spark.range(4)
            )
            intermediate, result = intermediate.inputFiles(), keep(result).inputFiles()
        assert is_stored(result) and not is_stored(intermediate)
    assert not is_stored(result)


def test_only_folders_created_by_current_run_are_removed(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "new"):
        folders.make_owned_folder(spark, str(folder))
        folders.remove_own_folder(spark, str(folder))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_has_no_local_fallback_on_cluster(master):
    assert scratch.scratch_root("hdfs:///shared", master) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_root(None, master)


def changes(spark, *rows: tuple):
    return frame(spark, "key long, value string, weight int", rows)


@pytest.mark.parametrize("review_every", [2, 16])
def test_keyed_table_applies_inserts_updates_and_deletes(spark, tmp_path, review_every):
    commits = [
        ([(1, "a", 1), (2, "b", 1)], [(1, "a"), (2, "b")]),
        ([(1, "a", -1), (1, "c", 1), (3, None, 1)], [(1, "c"), (2, "b"), (3, None)]),
        ([(1, "c", -1), (2, "b", -1)], [(3, None)]),
        ([(1, "a", 1)], [(1, "a"), (3, None)]),
    ]
    alternating_writers = cycle(
        KeyedTable(spark, str(tmp_path), ["key"], review_every) for _ in range(2)
    )
    for (rows, expected), table in zip(commits, alternating_writers):
        table.commit(changes(spark, *rows))
        assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(where=F.col("value") == "b")) == []


def test_large_table_is_not_rewritten_for_small_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], review_every=1)
    for start, end in [(0, 50_000), (50_000, 50_001), (50_001, 90_000)]:
        table.commit(spark.range(start, end).withColumn("weight", F.lit(1)))
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=0",
        "version=2",
    ]
    assert table.read().count() == 90_000


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.commit(changes(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.commit(
            spark.range(4).select(
                F.col("id").alias("key"), F.raise_error("executor lost").cast("string")
            )
        )
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [(1, "a")])

    table.commit(changes(spark, (2, "b", 1)), version=1)
    mtimes_before = get_file_mtimes(tmp_path)
    table.commit(changes(spark, (2, "b", 1)), version=1)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_versions_beyond_retention_limit_expire(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PUBLISHED_STATES", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], review_every=1)
    version_store = VersionStore(spark, f"{tmp_path}/states")
    for key in range(4):
        table.commit(changes(spark, (key, "a", 1)))
        version_store.publish(spark.range(key), key)
    retained_versions = sorted(
        f"{path.parent.name} {path.name[-1]}" for path in tmp_path.glob("*/version=*")
    )
    assert retained_versions == [
        "changes 3",
        "snapshots 2",
        "snapshots 3",
        "states 2",
        "states 3",
    ]
    assert table.read().count() == 4
    assert table.has_changes_after(2) and not table.has_changes_after(1)
