"""Query entry points for the streaming jobs. Each replays its input tables, restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import flatten
from filmstrata.streaming.details import CurrentDetails, FetchProgress, RetryBursts
from filmstrata.streaming.job import StreamingJob
from filmstrata.streaming.layers import BronzeIngest, LiveCounts
from filmstrata.streaming.lookups import ListingLookup
from filmstrata.streaming.replay import replay


def _run_replay(
    job_class: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, scratch_folder(spark, "stream"))
    replay(job, data_dir)
    return job.result()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of year files and return the flattened bronze table."""
    return flatten(_run_replay(BronzeIngest, spark, data_dir))


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film counts per country, genre and month, seeded from bronze and updated as rows arrive."""
    return _run_replay(LiveCounts, spark, data_dir)


def stream_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's current details, excluding films deleted at the source."""
    return _run_replay(CurrentDetails, spark, data_dir)


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of detail requests and their outcomes."""
    return _run_replay(FetchProgress, spark, data_dir)


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of failed detail requests for each film."""
    return _run_replay(RetryBursts, spark, data_dir)


def stream_listing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film listing with its first usable detail response within the next hour, if any."""
    return _run_replay(ListingLookup, spark, data_dir)
