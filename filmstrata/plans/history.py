"""Track changes to films across loads.

Every job first deduplicates bronze to one row per id and load. A window partitioned by id then
contains at most one row per load, regardless of how often the film was fetched.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.generators import explode_rows
from filmstrata.functions.lists import (
    concat_matching_names,
    reported_countries,
    split_list_text,
)
from filmstrata.operators.ranking import top_k_per_group
from filmstrata.plans.silver import is_film, get_latest_rows_per_load

# Columns used for change detection. Popularity and votes are excluded because they change on every fetch.
CHANGE_TRACKED_COLUMNS = (
    "budget",
    "genres",
    "production_countries",
    "release_date",
    "revenue",
    "status",
    "title",
)
VERSIONED_COLUMNS = ("title", "status", "release_date", "budget", "revenue")


def _film_history_window():
    return Window.partitionBy("id").orderBy("sample_date")


def _get_numbered_loads(bronze: DataFrame) -> DataFrame:
    """Number the loads by date. There is at most one load per date, so the result is small enough to broadcast."""
    date_window = Window.orderBy("sample_date")
    dates = bronze.select("sample_date").distinct()
    load_columns = {
        "load_no": F.row_number().over(date_window),
        "next_date": F.lead("sample_date").over(date_window),
        "loads": F.count("*").over(Window.partitionBy()).cast("int"),
    }
    return F.broadcast(dates.withColumns(load_columns))


def compare_loads(bronze: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in each load relative to the previous load."""
    film_window = _film_history_window()
    load_no = F.col("load_no")
    values = F.struct(*CHANGE_TRACKED_COLUMNS)
    snapshots = (
        get_latest_rows_per_load(bronze)
        .join(_get_numbered_loads(bronze), "sample_date")
        .withColumns(
            {
                "earlier": F.when(
                    F.lag(load_no).over(film_window) == load_no - 1,
                    F.lag(values).over(film_window),
                ),
                "in_next_load": F.lead(load_no)
                .over(film_window)
                .eqNullSafe(load_no + 1),
            }
        )
    )
    previous = F.col("earlier")
    changed_columns = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(previous[name])
            for name in CHANGE_TRACKED_COLUMNS
        }
    )
    diffs = snapshots.withColumn("edits", F.when(previous.isNotNull(), changed_columns))

    change_type = F.when(F.col("edits") != "", "changed").when(
        previous.isNull() & (load_no > 1), "added"
    )
    next_change_type = F.when(
        F.col("next_date").isNotNull() & ~F.col("in_next_load"), "removed"
    )
    events = explode_rows(
        {
            "sample_date": F.col("sample_date"),
            "change_type": change_type,
            "changed_columns": F.col("edits"),
        },
        {
            "sample_date": F.col("next_date"),
            "change_type": next_change_type,
            "changed_columns": F.lit(None),
        },
    )
    return (
        diffs.select("id", events)
        .filter(F.col("change_type").isNotNull())
        .select("sample_date", "id", "change_type", "changed_columns")
    )


def build_film_versions(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's title, status, release date, budget and revenue.

    A version is valid from its first load (inclusive) to the first load of the next version (exclusive).
    """
    film_window = _film_history_window()
    values = F.struct(*VERSIONED_COLUMNS)
    return (
        get_latest_rows_per_load(bronze)
        .withColumn("unchanged", values.eqNullSafe(F.lag(values).over(film_window)))
        .filter(~F.col("unchanged"))
        .select(
            "id",
            F.row_number().over(film_window).alias("version_no"),
            F.col("sample_date").cast("date").alias("valid_from"),
            F.lead("sample_date").over(film_window).cast("date").alias("valid_to"),
            *VERSIONED_COLUMNS,
        )
    )


def rank_countries_as_of_loads(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` countries by film count as of each load.

    To avoid rebuilding silver per load, each row emits +1 for its countries and -1 for those in the
    film's previous row. A running sum over the aggregated deltas gives the point-in-time counts.
    """
    countries = F.when(
        is_film(), reported_countries(split_list_text("production_countries"))
    )
    delta_rows = explode_rows(
        {"countries": F.col("now"), "step": F.lit(1)},
        {"countries": F.col("before"), "step": F.lit(-1)},
    )
    country_deltas = (
        get_latest_rows_per_load(bronze)
        .select("id", "sample_date", countries.alias("now"))
        .withColumn("before", F.lag("now").over(_film_history_window()))
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select("sample_date", delta_rows)
        .withColumn("country", F.explode("countries"))
        .groupBy("sample_date", "country")
        .agg(F.sum("step").alias("step"))
    )
    loads = _get_numbered_loads(bronze)
    country_window = Window.partitionBy("country").orderBy("load_no")
    effective_loads = F.sequence(
        "load_no", F.coalesce(F.lead("load_no").over(country_window) - 1, "loads")
    )
    counts = (
        country_deltas.join(loads, "sample_date")
        .select(
            "country",
            F.sum("step").over(country_window).alias("count"),
            effective_loads.alias("held"),
        )
        .filter(F.col("count") > 0)
        .withColumn("load_no", F.explode("held"))
    )
    top_countries = top_k_per_group(
        counts, ["load_no"], [F.desc("count"), "country"], k
    )
    return top_countries.join(loads, "load_no").select(
        F.col("sample_date").alias("as_of"), "place", "country", "count"
    )
