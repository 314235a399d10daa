"""Bronze storage: one partition per load, which can be appended to or replaced without exposing partial writes.

Files are stored under `sample_date=<load>/generation=<n>/delivery=<name>/`; only a load's highest generation is read.
To replace a load, the next generation is staged and then renamed into place, so every row is present exactly once
no matter when a job stops. A run deletes the superseded generations that it wrote itself and logs the others.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from filmstrata.sources import folders

log = logging.getLogger(__name__)


class StoredLoads:
    """The bronze table stored under a path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        folders.make_folder(spark, path)

    def _values(self, folder: str) -> list[str]:
        return [
            name.partition("=")[2] for name in folders.list_names(self._spark, folder)
        ]

    def _folder(self, load: str, generation: int) -> str:
        return f"{self._path}/sample_date={load}/generation={generation}"

    def _generations(self, load: str) -> list[int]:
        return sorted(map(int, self._values(f"{self._path}/sample_date={load}")))

    def _current(self) -> dict[str, int]:
        return {
            load: generations[-1]
            for load in self._values(self._path)
            if (generations := self._generations(load))
        }

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later changes are not reflected in it."""
        current_paths = (
            self._folder(*partition) for partition in self._current().items()
        )
        reader = self._spark.read.schema(BRONZE_SCHEMA).option("basePath", self._path)
        return reader.parquet(*current_paths).select(*BRONZE_COLUMNS)

    def file_sizes(self) -> dict[str, dict[str, list[int]]]:
        """Return the size in bytes of every data file, grouped by load and delivery."""
        current_paths = {
            load: self._folder(load, generation)
            for load, generation in self._current().items()
        }
        return {
            load: {
                name: folders.file_sizes(self._spark, f"{folder}/delivery={name}")
                for name in self._values(folder)
            }
            for load, folder in current_paths.items()
        }

    def append(self, rows: DataFrame, delivery: Column | None = None) -> None:
        """Append rows without deduplicating. Each `delivery` value is written to its own partition."""
        current_generations = self._current()
        loads = [load for (load,) in rows.select("sample_date").distinct().collect()]
        generations = [current_generations.get(load, 0) for load in loads]
        for partition in zip(loads, generations):
            folders.make_owned_folder(self._spark, self._folder(*partition))
        if loads:
            output_rows = rows.select(
                *BRONZE_COLUMNS,
                F.map_from_arrays(F.lit(loads), F.lit(generations))[
                    F.col("sample_date")
                ].alias("generation"),
                (
                    F.lit("unnamed") if delivery is None else delivery.cast("string")
                ).alias("delivery"),
            )
            output_rows.write.mode("append").partitionBy(
                "sample_date", "generation", "delivery"
            ).parquet(self._path)

    def replace(self, loads: Iterable[str], rows: DataFrame, delivery: str) -> None:
        """Overwrite the given loads with `rows`, which may be read from those same loads."""
        staging_dir = folders.make_temporary_folder(self._spark, self._path, "_draft")
        output_rows = rows.select(*BRONZE_COLUMNS, F.lit(delivery).alias("delivery"))
        output_rows.write.mode("append").partitionBy("sample_date", "delivery").parquet(
            staging_dir
        )
        for load in loads:
            old_generations = self._generations(load)
            folders.make_folder(self._spark, f"{staging_dir}/sample_date={load}")
            folders.rename(
                self._spark,
                f"{staging_dir}/sample_date={load}",
                self._folder(load, old_generations[-1] + 1),
            )
            for generation in old_generations:
                folders.remove_own_folder(self._spark, self._folder(load, generation))
        folders.remove_own_folder(self._spark, staging_dir)
        if stale_paths := self.replaced_folders():
            log.warning(
                "these folders of earlier runs are no longer read, and should be deleted: %s",
                ", ".join(stale_paths),
            )

    def replaced_folders(self) -> list[str]:
        """Return the paths of superseded generations that are still in storage."""
        return [
            self._folder(load, generation)
            for load in self._current()
            for generation in self._generations(load)[:-1]
        ]
