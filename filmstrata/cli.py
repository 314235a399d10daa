"""The command line: run the catalogue, keep a table current from a stream, run one query, or list the queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from filmstrata.plans import catalog
from filmstrata.plans.ledger import CompletedOutput
from filmstrata.registry import AREAS, STREAMING_JOBS, all_queries, discover_queries
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR
from filmstrata.session import build_session
from filmstrata.sources.landing import LandingFolder
from filmstrata.sources.tables import read_year_files
from filmstrata.sources.year_files import YearFileTable
from filmstrata.streaming.job import catch_up


def _print_outputs(completed_outputs: dict[str, CompletedOutput]) -> None:
    for name, output in completed_outputs.items():
        print(f"{name:<26}{output.row_count:>14,} rows, finished in run {output.run}")


def _run(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    year_range = {"first_year": args.first_year, "last_year": args.last_year}
    _print_outputs(
        catalog.run_from_responses(
            spark,
            args.input,
            args.output,
            args.run_date,
            **year_range,
            cap=args.cap,
            resume=args.resume,
        )
    )


def _run_load(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    files = (
        LandingFolder(spark, args.landing)
        if args.landing
        else YearFileTable(read_year_files(spark, args.input))
    )
    source_path = args.landing or args.input
    _print_outputs(
        catalog.run_from_year_files(
            files, source_path, args.output, args.run_date, args.resume
        )
    )


def _run_stream(args: argparse.Namespace) -> None:
    job = STREAMING_JOBS[args.job](build_session(args.master), args.output)
    writer = job.follow(args.input, args.files_per_batch)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)


def _run_query(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](build_session(args.master), args.input)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, query in discover_queries(area).items():
            print(f"  {name:<28}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmstrata", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    commands = parser.add_subparsers(dest="command", required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", required=True, help="folder that receives every stage's tables"
    )
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="load date (default: today)",
    )
    common.add_argument(
        "--resume",
        action="store_true",
        help="keep what the last run with these arguments finished",
    )

    run = commands.add_parser(
        "run", parents=[common], help="from landed API responses to the gold reports"
    )
    run.add_argument(
        "--input",
        required=True,
        help="folder with listing_pages.parquet and detail_responses.parquet",
    )
    run.add_argument("--first-year", type=int, default=FIRST_YEAR)
    run.add_argument("--last-year", type=int, default=LAST_YEAR)
    run.add_argument(
        "--cap",
        type=int,
        help="stop the extract after this many records, newest year first",
    )
    run.set_defaults(action=_run)

    load = commands.add_parser(
        "load", parents=[common], help="from landed year files to the gold reports"
    )
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder with movies_data_<year>.csv files, at any depth"
    )
    source_group.add_argument("--input", help="folder with year_files.parquet")
    load.set_defaults(action=_run_load)

    stream = commands.add_parser(
        "stream",
        help="keep a table current from the files that land in the input tables",
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--input",
        required=True,
        help="folder with the input tables, each a folder of Parquet files",
    )
    stream.add_argument(
        "--output",
        required=True,
        help="folder for the job's tables and its saved progress",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval (default: catch up and stop)",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    stream.set_defaults(action=_run_stream)

    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--input", required=True, help="folder with the input tables")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--save",
        help="write the result as Parquet to this new path instead of showing it",
    )
    query.set_defaults(action=_run_query)

    commands.add_parser("list", help="list the queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmstrata").setLevel(logging.INFO)
    args.action(args)
