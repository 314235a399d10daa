"""Versioned Parquet tables for jobs that update their output incrementally.

Each commit writes a new folder and becomes visible once Spark writes its _SUCCESS marker. Committed files are
immutable, so the last committed state stays readable if a job fails at any point. A table supports one
writer at a time. A run expires only its own old, superseded commits, never those of earlier runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.latest import WEIGHT
from filmstrata.operators.skew import broadcast_if_small
from filmstrata.sources import folders
from filmstrata.sources.file_ranges import Extent, FileRanges, AffectedRanges

# Compact a keyed table into a new snapshot once its changes reach this fraction of the current snapshot's size,
# or span so many commits that listing them slows every read.
SNAPSHOT_CHANGE_RATIO = 0.25
SNAPSHOT_COMMIT_THRESHOLD = 1024

# Versions to retain for tables that are fully rewritten every batch, since readers may still be using older ones.
PUBLISHED_STATES = 8


class VersionStore:
    """A Parquet dataset partitioned by version number, with one schema across all versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None
        self._complete: set[int] = set()

    def folder(self, version: int) -> str:
        """Return the partition path for a version."""
        return f"{self.path}/version={version}"

    def committed(self) -> list[int]:
        """Return the committed versions in ascending order."""
        listed_versions = {
            int(name.removeprefix("version="))
            for name in folders.list_names(self.spark, self.path)
        }
        self._complete = {
            version
            for version in listed_versions
            if version in self._complete
            or folders.exists(self.spark, f"{self.folder(version)}/_SUCCESS")
        }
        return sorted(self._complete)

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(self.committed(), default=None)

    def commit(self, rows: DataFrame, version: int) -> None:
        """Write rows as a version, overwriting any partial write. Do nothing if it is already committed."""
        if version not in self.committed():
            folders.make_owned_folder(self.spark, self.folder(version))
            writer = rows.write.mode("overwrite").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self.folder(version))
            self._schema = rows.schema

    def publish(self, rows: DataFrame, version: int) -> None:
        """Commit a full snapshot of a small table and expire versions beyond the retention limit."""
        self.commit(rows, version)
        self.expire(before=self.committed()[-PUBLISHED_STATES:][0])

    def expire(self, before: int) -> None:
        """Delete versions older than `before` that were written by this run."""
        for version in self.committed():
            if version < before:
                folders.remove_own_folder(self.spark, self.folder(version))

    def size(self, versions: Sequence[int]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum(
            folders.folder_size(self.spark, self.folder(version))
            for version in versions
        )

    def read(
        self, versions: Sequence[int], files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given versions, or a subset of their files, including the `version` partition column."""
        reader = self.spark.read.option("basePath", self.path)
        reader = reader.schema(self._schema) if self._schema else reader
        if files is None:
            return reader.parquet(*map(self.folder, versions))
        return (
            reader.parquet(*files)
            if files
            else reader.parquet(self.folder(versions[-1])).limit(0)
        )

    def require_latest(self) -> int:
        """Return the latest committed version, or raise FileNotFoundError if there are no commits."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been committed in {self.path}")
        return latest

    def read_latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read([self.require_latest()]).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a changelog.

    Key columns must be non-null and fixed-width. A commit writes only changes: inserted rows with weight +1
    and exact copies of deleted rows with weight -1. Downstream aggregates update incrementally by summing
    these weights. Rows are sorted by `extent`, which defaults to the first key column. Every `review_every`
    commits, the table checks whether to compact the changelog into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        review_every: int = 16,
        extent: Extent | None = None,
    ):
        self.keys = list(keys)
        self._review_every = review_every
        self._extent = extent or Extent.at(self.keys[0])
        self._snapshots = VersionStore(spark, f"{path}/snapshots")
        self._changes = VersionStore(spark, f"{path}/changes")

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(
            self._snapshots.committed() + self._changes.committed(), default=None
        )

    def read(
        self, where: Column | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `where`.

        Pass `touching`, a single-column DataFrame of longs, to skip files that cannot contain those values. The
        result includes every row whose extent contains one of them, and may include other rows in between.

        A row is current unless its key was deleted in a later version. The read avoids a shuffle as long
        as the set of deleted keys is small enough to broadcast.
        """
        snapshot_version = self._snapshots.require_latest()
        change_versions = self._versions_after(snapshot_version)
        predicate = F.lit(True)
        snapshot_files = None
        change_files = None
        if touching is not None:
            snapshot_ranges = self._ranges(self._snapshots, [snapshot_version])
            change_ranges = self._ranges(self._changes, change_versions)
            affected_ranges = AffectedRanges(
                touching, {**snapshot_ranges, **change_ranges}
            )
            predicate = affected_ranges.holds(self._extent)
            snapshot_files = affected_ranges.files(snapshot_ranges)
            change_files = affected_ranges.files(change_ranges)
        if where is not None:
            predicate &= where

        rows = self._snapshots.read([snapshot_version], snapshot_files).filter(
            predicate
        )
        if change_versions:
            changes = self._changes.read(change_versions, change_files).filter(
                predicate
            )
            rows = rows.unionByName(changes.filter(F.col(WEIGHT) > 0).drop(WEIGHT))
            rows = self._without(
                rows, changes.filter(F.col(WEIGHT) < 0).select(*self.keys, "version")
            )
        return rows.drop("version")

    def has_changes_after(self, version: int) -> bool:
        """Return whether the changes for `version + 1` are committed and have not expired."""
        return version + 1 in self._changes.committed()

    def changes_after(self, version: int) -> DataFrame:
        """Read all weighted changes committed after `version`. Requires `has_changes_after(version)`."""
        return self._changes.read(self._versions_after(version)).drop("version")

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit weighted changes as `version`, defaulting to the next one. Idempotent per version."""
        current_version = self.version()
        if current_version is None:
            self._snapshots.commit(
                self._extent.arrange(changes.drop(WEIGHT), self.keys), version or 0
            )
            return
        version = current_version + 1 if version is None else version
        if version > current_version:
            self._changes.commit(self._extent.arrange(changes, self.keys), version)
            if self._snapshot_is_due():
                self._take_snapshot(version)

    def _take_snapshot(self, version: int) -> None:
        """Write a snapshot and expire old versions, keeping the previous snapshot and its changes for active readers."""
        previous_version = self._snapshots.require_latest()
        self._snapshots.commit(self._extent.arrange(self.read(), self.keys), version)
        self._snapshots.expire(before=previous_version)
        self._changes.expire(before=previous_version + 1)

    def _snapshot_is_due(self) -> bool:
        snapshot_version = self._snapshots.latest()
        change_versions = self._versions_after(snapshot_version)
        if len(change_versions) % self._review_every:
            return False
        size_threshold_reached = self._changes.size(
            change_versions
        ) >= SNAPSHOT_CHANGE_RATIO * self._snapshots.size([snapshot_version])
        return (
            size_threshold_reached or len(change_versions) >= SNAPSHOT_COMMIT_THRESHOLD
        )

    def _ranges(self, commits: VersionStore, versions: Sequence[int]) -> FileRanges:
        ranges_per_version = (
            self._extent.file_ranges(commits.spark, commits.folder(version))
            for version in versions
        )
        return {
            path: bounds
            for ranges in ranges_per_version
            for path, bounds in ranges.items()
        }

    def _without(self, rows: DataFrame, deleted_keys: DataFrame) -> DataFrame:
        prefixed_keys = deleted_keys.toDF(
            *(f"_{name}" for name in deleted_keys.columns)
        )
        join_conditions = [
            F.col("_version") > F.col("version"),
            *(F.col(f"_{key}") == F.col(key) for key in self.keys),
        ]
        return rows.join(
            broadcast_if_small(prefixed_keys, deleted_keys.count()),
            join_conditions,
            "anti",
        )

    def _versions_after(self, version: int) -> list[int]:
        return [
            change_version
            for change_version in self._changes.committed()
            if change_version > version
        ]
