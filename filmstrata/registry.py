"""Registry of queries and streaming jobs by name. A query takes a Spark session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from filmstrata.streaming.details import CurrentDetails, FetchProgress, RetryBursts
from filmstrata.streaming.layers import BronzeIngest, LiveCounts
from filmstrata.streaming.lookups import ListingLookup

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "reports", "quality", "matching", "models", "streaming")

STREAMING_JOBS = {
    "bronze_ingest": BronzeIngest,
    "gold_counts": LiveCounts,
    "detail_upsert": CurrentDetails,
    "fetch_progress": FetchProgress,
    "retry_bursts": RetryBursts,
    "listing_lookup": ListingLookup,
}


def discover_queries(subpackage: str) -> dict[str, Query]:
    """Return the public functions defined in a subpackage's `queries` module, keyed by name."""
    module = import_module(f"filmstrata.{subpackage}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from every subpackage in `AREAS`, keyed by name."""
    return {
        name: query
        for subpackage in AREAS
        for name, query in discover_queries(subpackage).items()
    }
