"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from filmstrata.concurrency import map_concurrently
from filmstrata.sources.folders import make_temporary_folder, remove_own_folder
from filmstrata.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[set[DataFrame]] = ContextVar("tables_in_scope")


def scratch_root(checkpoint_dir: str | None, master: str) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    if checkpoint_dir:
        return checkpoint_dir
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir` that lasts as long as the application."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return make_temporary_folder(
        spark,
        scratch_root(checkpoint_dir, spark.sparkContext.master),
        f"filmstrata-{label}",
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table to truncate its lineage and give the planner accurate size statistics."""
    folder = scratch_folder(df.sparkSession, label)
    table = write_table(df, folder, label)
    _scratch_folder_by_table[table] = folder
    _tables_in_scope.get(set()).add(table)
    return table


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda label: materialize(tables[label], label), tables
    )


def release(table: DataFrame) -> None:
    """Delete the files of a table returned by `materialize`. This is a no-op for any other DataFrame."""
    if folder := _scratch_folder_by_table.pop(table, None):
        remove_own_folder(table.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the tables materialized in the block on exit, except those passed to the yielded function."""
    outer_tables = _tables_in_scope.get(set())
    scope_tables = set()

    def retain(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        outer_tables.add(table)
        return table

    token = _tables_in_scope.set(scope_tables)
    try:
        yield retain
    finally:
        _tables_in_scope.reset(token)
        for table in scope_tables:
            release(table)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block. Intended for queries that write their results.

    By default, shuffle files stay on executor disks until the application runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
