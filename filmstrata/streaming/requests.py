"""Tracks processed requests to deduplicate redelivered responses, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.latest import WEIGHT
from filmstrata.operators.skew import prefilter_by_keys
from filmstrata.sources.scratch import materialize
from filmstrata.sources.versioned import KeyedTable

_KEY_COLUMNS = ("landed_micros", "request_id")


class SeenRequests:
    """A table of processed request IDs, sorted by `landed_at`.

    Spark's built-in deduplication needs a watermark to bound its state, and drops older rows. This table never
    evicts keys. Duplicates share the same `landed_at`, so a batch reads only the files covering its timestamps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _KEY_COLUMNS)

    def first_seen(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct responses not seen in earlier batches. A replayed batch gets the same rows."""
        new_responses = materialize(
            responses.distinct().withColumn(
                "landed_micros", F.unix_micros("landed_at")
            ),
            "responses",
        )
        if self._table.version() is not None:
            seen_keys = self._table.read(
                F.col("batch_id") < batch_id,
                touching=new_responses.select("landed_micros"),
            )
            new_responses = materialize(
                new_responses.join(
                    prefilter_by_keys(seen_keys, new_responses.select(*_KEY_COLUMNS)),
                    list(_KEY_COLUMNS),
                    "anti",
                ),
                "responses",
            )
        new_keys = new_responses.select(
            *_KEY_COLUMNS,
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(1).alias(WEIGHT)
        )
        self._table.commit(new_keys, batch_id)
        return new_responses.select(responses.columns)
