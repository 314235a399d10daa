"""Streaming jobs that consume film detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.functions.times import (
    HOUR_MICROS,
    MINUTE_MICROS,
    micros_between,
    utc_hour_start,
)
from filmstrata.operators.latest import (
    compute_upsert_changes,
    compute_replacement_changes,
)
from filmstrata.operators.skew import prefilter_by_keys
from filmstrata.operators.temporal import merge_intervals
from filmstrata.plans.details import record_fields
from filmstrata.schemas import detail_body_schema
from filmstrata.sources.file_ranges import Extent
from filmstrata.sources.responses import (
    HTTP_NOT_FOUND,
    HTTP_THROTTLED,
    RESPONSE_ORDER,
    parse_bodies,
)
from filmstrata.sources.versioned import KeyedTable, VersionStore
from filmstrata.streaming.job import StreamingJob
from filmstrata.streaming.requests import SeenRequests

CURRENT_FIELDS = ("title", "status", "release_date", "budget", "revenue", "vote_count")

BURST_GAP_MICROS = 5 * MINUTE_MICROS


def _outcomes(responses: DataFrame) -> DataFrame:
    return parse_bodies(responses, detail_body_schema("id")).drop("body")


class CurrentDetails(StreamingJob):
    """Maintains each film's current details: the latest usable response, unless a 404 came after it.

    A deleted film is kept as a tombstone, so that an older, late-arriving response cannot restore it.
    """

    inputs = ("detail_responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/details", ["movie_id"])

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(responses, self._decide)

    def _decide(self, responses: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's usable responses and 404 tombstones."""
        updates = (
            parse_bodies(responses, detail_body_schema(*CURRENT_FIELDS))
            .filter(F.col("usable") | (F.col("http_status") == HTTP_NOT_FOUND))
            .select(
                "movie_id",
                "request_id",
                "fetched_at",
                *record_fields(CURRENT_FIELDS),
                "usable",
            )
        )
        movie_ids = responses.select("movie_id")
        existing = (
            None
            if self._table.version() is None
            else prefilter_by_keys(self._table.read(touching=movie_ids), movie_ids)
        )
        self._table.commit(
            compute_upsert_changes(existing, updates, ["movie_id"], RESPONSE_ORDER),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._table.read(where=F.col("usable")).drop("usable")


class FetchProgress(StreamingJob):
    """Counts requests and their outcomes per UTC hour of `fetched_at`.

    There is no watermark, so a response is counted in its event-time hour however late it arrives. Each
    micro-batch adds its counts to the published table, which has one row per hour.
    """

    inputs = ("detail_responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = VersionStore(spark, f"{folder}/hours")
        self._requests = SeenRequests(spark, f"{folder}/requests")

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(_outcomes(responses), self._add)

    def _add(self, responses: DataFrame, batch_id: int) -> None:
        committed_versions = self._hours.committed()
        if batch_id in committed_versions:
            return
        status = F.col("http_status")
        outcome_conditions = {
            "usable": F.col("usable"),
            "not_found": status == HTTP_NOT_FOUND,
            "throttled": status == HTTP_THROTTLED,
        }
        metrics = {
            "requests": F.lit(True),
            **outcome_conditions,
            "other_failures": ~F.greatest(*outcome_conditions.values()),
            "landed_late": micros_between("fetched_at", "landed_at") > HOUR_MICROS,
        }
        counts = self._requests.first_seen(responses, batch_id).select(
            utc_hour_start("fetched_at").alias("hour_start"),
            *(
                condition.eqNullSafe(True).cast("bigint").alias(name)
                for name, condition in metrics.items()
            ),
        )
        if committed_versions:
            counts = counts.unionByName(self._hours.read_latest())
        self._hours.publish(
            counts.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._hours.read_latest()


class RetryBursts(StreamingJob):
    """Sessionizes each film's failed requests into bursts, with a maximum gap of five minutes between failures.

    A session window would drop late failures and delay the output of open bursts. Instead, all bursts, including
    single failures, are stored in a table, and each micro-batch merges its failures with the adjacent bursts.
    """

    inputs = ("detail_responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        padded_extent = Extent(
            F.unix_micros("first_at") - BURST_GAP_MICROS,
            F.unix_micros("last_at") + BURST_GAP_MICROS,
        )
        self._table = KeyedTable(
            spark, f"{folder}/bursts", ["movie_id", "first_at"], extent=padded_extent
        )
        self._requests = SeenRequests(spark, f"{folder}/requests")

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            _outcomes(responses).filter(~F.col("usable")), self._merge
        )

    def _merge(self, responses: DataFrame, batch_id: int) -> None:
        intervals = self._requests.first_seen(responses, batch_id).select(
            "movie_id",
            F.col("fetched_at").alias("first_at"),
            F.col("fetched_at").alias("last_at"),
            F.lit(1).alias("failures"),
            F.col("http_status")
            .eqNullSafe(HTTP_THROTTLED)
            .cast("int")
            .alias("throttled"),
        )
        existing = None
        if self._table.version() is not None:
            candidate_bursts = self._table.read(
                touching=intervals.select(F.unix_micros("first_at"))
            )
            existing = prefilter_by_keys(candidate_bursts, intervals.select("movie_id"))
            intervals = intervals.unionByName(existing)
        bursts = merge_intervals(
            intervals, "movie_id", BURST_GAP_MICROS, ["failures", "throttled"]
        )
        self._table.commit(compute_replacement_changes(existing, bursts), batch_id)

    def result(self) -> DataFrame:
        return self._table.read(where=F.col("failures") >= 2)
