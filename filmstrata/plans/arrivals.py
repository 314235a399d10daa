"""An incrementally loaded bronze table that handles late-arriving and duplicate data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.skew import prefilter_by_keys
from filmstrata.schemas import BRONZE_COLUMNS
from filmstrata.sources.loads import StoredLoads
from filmstrata.sources.scratch import materialize_all


class BronzeTable(StoredLoads):
    """Stored bronze loads that support idempotent merges of incoming batches."""

    def merge(self, batch: DataFrame) -> DataFrame:
        """Append each row that is not already stored to its load, and return the row counts per load.

        An interrupted merge can be completed by rerunning it.
        """
        counts_before, new_rows = materialize_all(
            rows_before=self._rows_per_load(self.read(), "rows_before"),
            rows_added=self._not_stored(batch.select(*BRONZE_COLUMNS)),
        )
        self.append(new_rows)
        return (
            self._rows_per_load(self.read(), "rows_after")
            .join(counts_before, "sample_date", "left")
            .join(self._rows_per_load(new_rows, "rows_added"), "sample_date", "left")
            .select("sample_date", "rows_before", "rows_added", "rows_after")
            .fillna(0)
        )

    def _not_stored(self, batch: DataFrame) -> DataFrame:
        """Return the distinct batch rows that are not already stored, comparing all columns.

        Stored rows are prefiltered to possible matches from the batch's load dates. Both sides go
        through one aggregation, so duplicates are combined before the shuffle.
        """
        load_dates = [
            row["sample_date"]
            for row in batch.select("sample_date").distinct().collect()
        ]
        candidates = prefilter_by_keys(
            self.read().filter(F.col("sample_date").isin(load_dates)), batch
        )
        return (
            batch.unionByName(
                candidates.withColumn("stored", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*BRONZE_COLUMNS)
            .agg(F.count("stored").alias("stored_copies"))
            .filter(F.col("stored_copies") == 0)
            .drop("stored_copies")
        )

    @staticmethod
    def _rows_per_load(rows: DataFrame, count_column: str) -> DataFrame:
        return rows.groupBy("sample_date").agg(F.count("*").alias(count_column))
