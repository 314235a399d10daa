"""Base class and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.tables import stream_input


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint in one folder on shared storage.

    A job recreated on the same folder resumes from the checkpoint. Spark may replay the last
    micro-batch after a failure, so every job applies batches idempotently.
    """

    # Names of the input tables that `writer` takes as streams, and of their arrival timestamp column.
    inputs: tuple[str, ...]
    arrival = "landed_at"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the given streams. The caller sets a trigger and starts the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def seed(self, data_dir: str) -> None:
        """Bootstrap the job from data that predates the streams. This is a no-op by default."""

    def follow(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Seed the job and build a writer that streams the input tables in `data_dir`."""
        self.seed(data_dir)
        return self.writer(
            *(
                stream_input(self.spark, data_dir, name, files_per_batch)
                for name in self.inputs
            )
        )

    def _checkpointed(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option("checkpointLocation", f"{self.folder}/progress")

    def _for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a writer that calls `process_batch` on each micro-batch, then releases the batch's scratch tables."""

        def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self._checkpointed(df).foreachBatch(process_batch_in_scope)


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
