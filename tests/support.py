"""Test helpers for building small inputs and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from filmstrata.crosscheck import load_sql
from filmstrata.operators import ranking, repeats, sketches, skew
from filmstrata.plans.silver import build_silver
from filmstrata.schemas import INPUT_SCHEMAS
from filmstrata.sources.versioned import VersionStore

MONDAY = datetime(2025, 1, 6, tzinfo=timezone.utc)

# All strings of length 1 to 3 built from characters that CSV tools are known to mishandle.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product(',"\r\n\t \\#\0😀\u2028\ufeff', repeat=length)
]


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower thresholds so small inputs exercise the large-table code paths: hot keys, many blocks, no broadcasts."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ranking, "POSITIONS_PER_BLOCK", 2)
    monkeypatch.setattr(repeats, "ROWS_PER_PART", 7)
    monkeypatch.setattr(repeats, "COPIES_KEPT_TOGETHER", 2)
    monkeypatch.setattr(ranking, "BITS_PER_PASS", 2)
    monkeypatch.setattr(sketches, "MERGE_BRANCHES", 2)


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after Monday 00:00 UTC."""
    return MONDAY + timedelta(minutes=minutes)


def film(id: int | None, **changes) -> dict:
    """Build a valid bronze row, with optional field overrides."""
    return {
        "adult": "False",
        "budget": 100,
        "genres": "['Drama']",
        "id": id,
        "overview": "A plot.",
        "popularity": 1.5,
        "production_countries": "['Chad']",
        "release_date": "2020-05-17",
        "revenue": 150,
        "runtime": 90,
        "spoken_languages": "['French']",
        "status": "Released",
        "title": f"Film {id}",
        "video": "False",
        "vote_average": 6.5,
        "vote_count": 10,
        "sample_date": "2025-01-06",
    } | changes


def _make_response_row(
    request_id: int, body, status: int | None, minute: float, landed: float | None
) -> dict:
    return {
        "request_id": request_id,
        "fetched_at": at(minute),
        "landed_at": at(minute if landed is None else landed),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_detail_row(
    request_id: int, movie_id: int, body="{}", status=200, minute=0.0, landed=None
) -> dict:
    """Build a detail_responses row."""
    return _make_response_row(request_id, body, status, minute, landed) | {
        "movie_id": movie_id
    }


def make_listing_row(
    request_id: int,
    crawl_id: int,
    page: int,
    body,
    status=200,
    minute=0.0,
    landed=None,
    year=2020,
) -> dict:
    """Build a listing_pages row."""
    page_key = {"crawl_id": crawl_id, "release_year": year, "page": page}
    return _make_response_row(request_id, body, status, minute, landed) | page_key


def make_listing_body(ids: Iterable[int | None], total_pages: int | None = 1) -> dict:
    """Build a listing response body."""
    return {
        "total_pages": total_pages,
        "results": [{"id": id, "popularity": 1.0} for id in ids],
    }


def make_year_file_row(
    text: str, path: str = "landing/a/movies_data_2020.csv", minute: float = 0
) -> dict:
    """Build a year_files row."""
    return {"file_path": path, "landed_at": at(minute), "csv_text": text}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, INPUT_SCHEMAS[table_name]), INPUT_SCHEMAS[table_name]
    )


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "movies_bronze", rows)


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return build_silver(make_bronze_df(spark, *rows))


def write_inputs(input_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def append_input_files(input_dir: Path, **tables: Sequence[dict]) -> None:
    """Append one Parquet file to each given input table, storing each table as a directory."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares exact values before floats, so rounding error does not change the order."""
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [[value is None for value in row], exact, floats]


def _to_tuples(table: pa.Table) -> list[tuple]:
    timestamp_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(timestamp_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    assert get_column_types(actual) == get_column_types(expected)
    for actual_row, expected_row in zip(
        sorted(_to_tuples(actual), key=_sort_key),
        sorted(_to_tuples(expected), key=_sort_key),
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a cross-check SQL query in DuckDB against a directory of input tables."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql(query_name)).to_arrow_table()


def solve_pagerank(
    nodes: Sequence, edges: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Solve the linear system for exact PageRank scores. Dangling nodes distribute their score to all nodes."""
    num_nodes = len(nodes)
    weights = np.array(
        [[edges.get((a, b), 0) + edges.get((b, a), 0) for b in nodes] for a in nodes],
        float,
    )
    weights[weights.sum(1) == 0] = 1
    transition_matrix = weights / weights.sum(1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transition_matrix.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameter values of the selected tests in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return list(dict.fromkeys(item.callspec.params["name"] for item in items))


def get_file_mtimes(directory: Path | str) -> Mapping[Path, int]:
    """Return the modification time of every file under a directory, to detect which files a job rewrote."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def opened_files() -> Iterator[set[str]]:
    """Track the input files of all versioned table reads made within the context."""
    input_files = set()
    original_read = VersionStore.read

    def read_and_track_files(*args) -> DataFrame:
        df = original_read(*args)
        input_files.update(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(VersionStore, "read", read_and_track_files)
        yield input_files


def measure_shuffle_bytes(spark: SparkSession, action) -> int:
    """Run an action and return the total size in bytes of the shuffle files created while it runs."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def iter_shuffle_file_sizes() -> Iterator[tuple[Path, int]]:
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield path, path.stat().st_size

    initial_sizes = dict(iter_shuffle_file_sizes())
    observed_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            wait([future], timeout=0.05)
            observed_sizes.update(iter_shuffle_file_sizes())
    future.result()
    return sum(
        size for path, size in observed_sizes.items() if path not in initial_sizes
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, without the initial AQE plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan, flags=re.MULTILINE
    )
