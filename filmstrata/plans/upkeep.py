"""Table maintenance: compact small files and purge films deleted at the source."""

import math
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.latest import latest_per_key
from filmstrata.operators.skew import lookup_join
from filmstrata.schemas import detail_body_schema
from filmstrata.sources.loads import StoredLoads
from filmstrata.sources.responses import HTTP_NOT_FOUND, RESPONSE_ORDER, parse_bodies
from filmstrata.sources.scratch import materialize
from filmstrata.sources.versioned import VersionStore

TARGET_FILE_BYTES = 128 * 2**20

_COMPACTED = "compacted"


def _row_location_hash() -> Column:
    """Hash a row's file path and row index. This distinguishes duplicate rows and is deterministic across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def lookup_by_load(values: dict[str, int]) -> Column:
    """Look up each row's load date (`sample_date`) in `values`."""
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return lookup_map.cast("map<string, long>")[F.col("sample_date")]


def count_files(table: StoredLoads) -> dict[str, int]:
    """Return the number of data files per load."""
    return {
        load: sum(map(len, deliveries.values()))
        for load, deliveries in table.file_sizes().items()
    }


def compact(table: StoredLoads, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite loads with too many files, or an oversized file, into files of roughly `target_bytes`.

    Returns the rewritten loads. Loads with no new data since their last compaction are skipped.
    """
    target_counts = {}
    for load, deliveries in table.file_sizes().items():
        sizes = list(chain(*deliveries.values()))
        num_files = math.ceil(sum(sizes) / target_bytes)
        if set(deliveries) != {_COMPACTED} and (
            len(sizes) > num_files or max(sizes, default=0) > 2 * target_bytes
        ):
            target_counts[load] = num_files
    if target_counts:
        *offsets, num_partitions = accumulate(target_counts.values(), initial=0)
        partition_id = lookup_by_load(dict(zip(target_counts, offsets))) + F.pmod(
            _row_location_hash(), lookup_by_load(target_counts)
        )
        df = (
            table.read()
            .filter(F.col("sample_date").isin(list(target_counts)))
            .withColumn("file", partition_id.cast("int"))
        )
        table.replace(
            target_counts, df.repartitionById(num_partitions, "file"), _COMPACTED
        )
    return list(target_counts)


def find_deleted_ids(responses: DataFrame) -> DataFrame:
    """Return the `id` of each film whose latest response is a 404, considering only usable responses and 404s."""
    is_not_found = F.col("http_status") == HTTP_NOT_FOUND
    candidates = parse_bodies(responses, detail_body_schema("id")).filter(
        F.col("usable") | is_not_found
    )
    latest = latest_per_key(
        candidates.select("movie_id", *RESPONSE_ORDER, "http_status"),
        ["movie_id"],
        RESPONSE_ORDER,
    )
    return latest.filter(is_not_found).select(F.col("movie_id").alias("id"))


@dataclass(frozen=True)
class PurgeResult:
    """Counts of removed and remaining rows in each layer after a purge."""

    bronze_removed: int
    bronze_left: int
    silver_removed: int
    silver_left: int


def purge_films(
    bronze: StoredLoads, silver: VersionStore, ids: DataFrame
) -> PurgeResult:
    """Delete all rows with the given ids from both layers, rewriting only the affected loads and tables.

    An interrupted purge can be completed by rerunning it. Superseded files written by an earlier run are no
    longer read, but remain in storage until they are deleted externally.
    """
    ids = materialize(ids, "deleted")

    def join_deleted_ids(df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("place", _row_location_hash())
        return lookup_join(hashed, ids, ["id"], ["place"], how, row_bytes=16).select(
            df.columns
        )

    removed_by_load = dict(
        join_deleted_ids(bronze.read(), "semi").groupBy("sample_date").count().collect()
    )
    if removed_by_load:
        affected = bronze.read().filter(
            F.col("sample_date").isin(list(removed_by_load))
        )
        bronze.replace(removed_by_load, join_deleted_ids(affected, "anti"), "purged")

    if silver_removed := join_deleted_ids(silver.read_latest(), "semi").count():
        silver.commit(
            join_deleted_ids(silver.read_latest(), "anti"), silver.require_latest() + 1
        )
    silver.expire(before=silver.require_latest())
    return PurgeResult(
        sum(removed_by_load.values()),
        bronze.read().count(),
        silver_removed,
        silver.read_latest().count(),
    )
