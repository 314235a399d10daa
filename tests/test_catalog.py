"""End-to-end tests for pipeline outputs, resumed runs and the CLI."""

from datetime import date

import pytest

from filmstrata import cli
from filmstrata.plans import catalog, gold
from filmstrata.plans.ledger import CompletedOutput, RunLedger
from filmstrata.plans.recovery import SimulatedFailure, stop_while_writing_silver
from filmstrata.plans.silver import read_films
from filmstrata.registry import all_queries
from filmstrata.sources.year_files import YearFileTable
from tests.support import (
    make_detail_row,
    get_file_mtimes,
    make_listing_row,
    make_listing_body,
    collect_sorted_rows,
    make_input_df,
    write_inputs,
    make_year_file_row,
)

RUN_DATE = date(2025, 3, 31)
TWO_FILMS_CSV = "adult,id,title,release_date,genres\nFalse,1,Spring,2020-03-01,['Drama']\nFalse,2,Autumn,2020-10-01,[]\n"


def command(command_line: str) -> None:
    cli.main(command_line.split())


def test_failed_run_resumes_without_reusing_partial_output(spark, tmp_path):
    year_files = YearFileTable(
        make_input_df(spark, "year_files", [make_year_file_row(TWO_FILMS_CSV)])
    )
    output_dir = str(tmp_path)

    def run_pipeline(**options) -> dict[str, CompletedOutput]:
        return catalog.run_from_year_files(
            year_files, "landing", output_dir, RUN_DATE, resume=True, **options
        )

    with pytest.raises(SimulatedFailure):
        run_pipeline(write_silver=stop_while_writing_silver)
    assert spark.read.parquet(f"{output_dir}/silver").count() == 1
    with pytest.raises(FileNotFoundError):
        read_films(spark, output_dir)

    bronze_mtimes = get_file_mtimes(tmp_path / "bronze")
    completed_outputs = run_pipeline()
    assert get_file_mtimes(tmp_path / "bronze") == bronze_mtimes
    assert (completed_outputs["bronze"], completed_outputs["silver"]) == (
        CompletedOutput(run=1, row_count=2),
        CompletedOutput(run=2, row_count=2),
    )
    assert collect_sorted_rows(
        gold.read_reports(spark, output_dir)["releases_per_month"]
    ) == [(1, "March", 1), (2, "October", 1)]

    all_mtimes = get_file_mtimes(tmp_path)
    assert run_pipeline() == completed_outputs
    assert {
        path.parent.name
        for path, _ in get_file_mtimes(tmp_path).items() - all_mtimes.items()
    } == {"runs"}


@pytest.mark.parametrize(
    "day, resume, kept", [(1, True, True), (2, True, False), (1, False, False)]
)
def test_outputs_are_reused_only_when_resuming_with_same_arguments(
    spark, tmp_path, day, resume, kept
):
    first_ledger = RunLedger(spark, str(tmp_path))
    first_ledger.start_run({"day": 1}, resume=True)
    first_ledger.produce("bronze", lambda: 7)
    second_ledger = RunLedger(spark, str(tmp_path))
    second_ledger.start_run({"day": day}, resume)
    expected = {"bronze": CompletedOutput(run=1, row_count=7)} if kept else {}
    assert (
        second_ledger.finished == RunLedger(spark, str(tmp_path)).finished == expected
    )


def test_full_run_from_responses_and_capped_rerun(spark, tmp_path, caplog):
    titles = {1: "One", 2: "Two", 3: ""}
    input_dir = write_inputs(
        tmp_path / "in",
        listing_pages=[
            make_listing_row(1, 1, 1, make_listing_body([1, 2, 3, 1, 4])),
            make_listing_row(2, 2, 1, make_listing_body([2]), year=2018),
        ],
        detail_responses=[
            make_detail_row(i, i, {"id": i, "title": t, "release_date": "2020-05-01"})
            for i, t in titles.items()
        ],
    )
    output_dir = tmp_path / "out"

    def get_stage_row_counts() -> list[int]:
        completed_outputs = RunLedger(spark, str(output_dir)).finished
        assert set(gold.REPORTS) < set(completed_outputs)
        return [
            completed_outputs[stage].row_count
            for stage in ("extracted", "bronze", "silver")
        ]

    command_line = f"run --input {input_dir} --output {output_dir} --first-year 2019 --last-year 2020 --run-date 2025-02-02"
    command(command_line)
    assert get_stage_row_counts() == [4, 4, 2]
    films_df = read_films(spark, str(output_dir))
    assert collect_sorted_rows(films_df, "title", "sample_date") == [
        ("one", "2025-02-02"),
        ("two", "2025-02-02"),
    ]
    assert {"extracted", "combined.csv", "bronze", "silver", "gold", "audit"} < {
        path.name for path in output_dir.iterdir()
    }
    assert (
        "bronze row" in caplog.text
        and "null_count" in caplog.text
        and "max_budget" in caplog.text
    )

    command(f"{command_line} --cap 1 --resume")
    assert get_stage_row_counts() == [1, 1, 1]


def test_cli_loads_landing_directory_and_queries_result(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "movies_data_2020.csv").write_text(TWO_FILMS_CSV)
    command(f"load --landing {tmp_path}/landing --output {tmp_path}/out")
    command(f"query silver_preview --input {tmp_path}/out")
    assert "autumn" in capsys.readouterr().out
    command(
        f"query drama_films_per_year --input {tmp_path}/out --save {tmp_path}/saved"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved")) == [(2020, 1)]


def test_rejects_empty_year_range_before_writing_output(spark, tmp_path):
    with pytest.raises(ValueError, match="year range"):
        catalog.run_from_responses(
            spark, "unused", str(tmp_path), RUN_DATE, first_year=2021, last_year=2020
        )
    assert not get_file_mtimes(tmp_path)


def test_cli_lists_every_query_with_its_description(capsys):
    command("list")
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in all_queries().items()
    )
