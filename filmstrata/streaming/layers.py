"""Streaming jobs that maintain the bronze and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.functions.times import utc_date
from filmstrata.plans.bronze import BRONZE_TABLE, with_load_date
from filmstrata.plans.incremental import SilverTable, dimension_counts
from filmstrata.schemas import BRONZE_SCHEMA
from filmstrata.sources.tables import read_bronze
from filmstrata.sources.year_files import parse_records
from filmstrata.streaming.job import StreamingJob


class BronzeIngest(StreamingJob):
    """Appends records from incoming year files to bronze, using the UTC date of `landed_at` as the load date.

    The job is stateless and needs no shuffle. Spark's file sink logs the files of each micro-batch, which
    gives exactly-once output across restarts.
    """

    inputs = ("year_files",)

    def writer(self, files: DataFrame) -> DataStreamWriter:
        records = with_load_date(
            parse_records(files, carry=["landed_at"]), utc_date("landed_at")
        )
        return (
            self._checkpointed(records)
            .format("parquet")
            .option("path", f"{self.folder}/{BRONZE_TABLE}")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(
            f"{self.folder}/{BRONZE_TABLE}"
        )


class LiveCounts(StreamingJob):
    """Publishes the film counts per country, genre and month after every micro-batch of bronze rows.

    Each batch is merged into a persisted silver table, and the counts are updated from its inserts and
    deletes. Films are stored in that table, so their number is not limited by Spark's state store.
    """

    inputs = ("bronze_arrivals",)
    arrival = "arrived_at"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.silver = SilverTable(spark, f"{folder}/silver")
        self._counts = dimension_counts(spark, f"{folder}/counts")

    def seed(self, data_dir: str) -> None:
        """Bootstrap silver from the existing bronze loads on the first run, then refresh the counts."""
        if self.silver.table.version() is None:
            self.silver.merge(read_bronze(self.spark, data_dir))
        self._counts.refresh(self.silver)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            arrivals, lambda batch_df, _: self._absorb(batch_df)
        )

    def _absorb(self, arrivals: DataFrame) -> None:
        self.silver.merge(arrivals)
        self._counts.refresh(self.silver)

    def result(self) -> DataFrame:
        return self._counts.read().withColumnRenamed("entries", "count")
