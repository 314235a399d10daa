"""The corpus operators on the command line: apply one to the input tables, or derive text from web archives."""

import argparse
from collections.abc import Sequence

from filmstrata.llm.warc import read_warc
from filmstrata.llm.warc_derivatives import write_derivatives
from filmstrata.registry import discover_queries
from filmstrata.session import build_session


def _run_query(args: argparse.Namespace) -> None:
    discover_queries("llm")[args.command](
        build_session(args.master), args.input
    ).write.parquet(args.output)


def _run_derive(args: argparse.Namespace) -> None:
    write_derivatives(read_warc(build_session(args.master), args.input), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmstrata.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, query_fn in discover_queries("llm").items():
        query = commands.add_parser(name, help=query_fn.__doc__)
        query.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        query.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        query.set_defaults(action=_run_query)

    derive = commands.add_parser(
        "derive",
        help="The metadata and the plain text of every response in web archives.",
    )
    derive.add_argument(
        "--input", required=True, help="a WARC file, or a folder of them"
    )
    derive.add_argument(
        "--output",
        required=True,
        help="folder that receives the new folders wat and wet",
    )
    derive.set_defaults(action=_run_derive)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.action(args)
