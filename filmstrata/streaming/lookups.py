"""Streaming as-of join between film listings and detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.functions.times import HOUR_MICROS, micros_between, period_number
from filmstrata.operators.latest import WEIGHT, compute_replacement_changes
from filmstrata.operators.skew import find_hot_keys, prefilter_by_keys
from filmstrata.operators.temporal import forward_asof_join
from filmstrata.schemas import detail_body_schema, listing_body_schema
from filmstrata.sources.file_ranges import Extent
from filmstrata.sources.responses import usable_responses
from filmstrata.sources.scratch import materialize
from filmstrata.sources.versioned import KeyedTable
from filmstrata.streaming.job import StreamingJob

_EVENT_COLUMNS = ("movie_id", "request_id", "fetched_at")


def _expand_film_hours(events: DataFrame, hours_later: list[int]) -> DataFrame:
    exploded = events.withColumn("later", F.explode(F.lit(hours_later)))
    return exploded.select("movie_id", (F.col("hour") + F.col("later")).alias("hour"))


def _prefilter_by_film_hours(table: KeyedTable, film_hours: DataFrame) -> DataFrame:
    """Read all rows matching the given (movie_id, hour) keys. The result may include false positives."""
    return prefilter_by_keys(table.read(touching=film_hours.select("hour")), film_hours)


class ListingLookup(StreamingJob):
    """Matches each listing of a film with the film's first usable detail response within the next hour.

    Spark's stream-stream join would pair every listing of a popular film with every response in the
    hour, and would need a watermark that drops late rows. Instead, responses are stored sorted by
    time, and only listings whose (movie_id, hour) keys are affected by a micro-batch are rejoined.
    """

    inputs = ("listing_pages", "detail_responses")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._details = KeyedTable(
            spark,
            f"{folder}/details",
            ["movie_id", "request_id"],
            extent=Extent.at("hour"),
        )
        self._matches = KeyedTable(
            spark,
            f"{folder}/matches",
            ["movie_id", "request_id"],
            extent=Extent.at("hour"),
        )

    def writer(self, listings: DataFrame, details: DataFrame) -> DataStreamWriter:
        listing_events = (
            usable_responses(listings, listing_body_schema("id"))
            .withColumn("movie_id", F.explode(F.array_distinct("body.results.id")))
            .filter(F.col("movie_id").isNotNull())
            .select(*_EVENT_COLUMNS, F.lit(False).alias("is_detail"))
        )
        detail_events = usable_responses(details, detail_body_schema("id")).select(
            *_EVENT_COLUMNS, F.lit(True).alias("is_detail")
        )
        events = listing_events.unionByName(detail_events).withColumn(
            "hour", period_number("fetched_at", HOUR_MICROS)
        )
        return self._for_each_batch(events, self._match)

    def _match(self, events: DataFrame, batch_id: int) -> None:
        batch_df = materialize(events.distinct(), "events")
        listings, details = (
            batch_df.filter(predicate).drop("is_detail")
            for predicate in ("NOT is_detail", "is_detail")
        )
        self._details.commit(details.withColumn(WEIGHT, F.lit(1)), batch_id)

        candidates = details.select(*_EVENT_COLUMNS)
        existing = None
        if self._matches.version() is not None:
            # Existing listings keep their match unless a new response precedes it; new ones need all responses in range.
            affected_keys = _expand_film_hours(details, hours_later=[-1, 0]).union(
                _expand_film_hours(listings, hours_later=[0])
            )
            existing = materialize(
                _prefilter_by_film_hours(self._matches, affected_keys), "matches"
            )
            matched_details = existing.filter(F.isnotnull("answer")).select(
                "movie_id", "answer.*"
            )
            stored_details = _prefilter_by_film_hours(
                self._details, _expand_film_hours(listings, hours_later=[0, 1])
            ).select(*_EVENT_COLUMNS)
            candidates = materialize(
                candidates.unionByName(matched_details)
                .unionByName(stored_details)
                .distinct(),
                "answers",
            )
            listings = listings.unionByName(existing.drop("answer")).distinct()

        hot_keys = find_hot_keys(
            listings.select("movie_id").union(candidates.select("movie_id")),
            ["movie_id"],
        )
        matches = forward_asof_join(
            listings, candidates, hot_keys, "fetched_at", HOUR_MICROS
        )
        self._matches.commit(compute_replacement_changes(existing, matches), batch_id)

    def result(self) -> DataFrame:
        return self._matches.read().select(
            F.col("request_id").alias("listing_request_id"),
            "movie_id",
            F.col("answer.request_id").alias("detail_request_id"),
            F.floor(micros_between("fetched_at", "answer.fetched_at") / 1000).alias(
                "wait_ms"
            ),
        )
