"""Data quality audits of the bronze layer: the data that cleaning drops, supersedes or casts to null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.casts import digest
from filmstrata.functions.generators import explode_rows
from filmstrata.functions.lists import (
    concat_matching_names,
    quoted_names,
    reported_countries,
    split_list_text,
)
from filmstrata.operators.sketches import merge_sketches
from filmstrata.operators.skew import find_hot_keys, with_group_aggregates
from filmstrata.plans.links import film_list_texts
from filmstrata.plans.silver import CLEANING_RULES, LOAD_ORDER, is_film
from filmstrata.quality.profile import SKETCH_PRECISION
from filmstrata.schemas import BRONZE_COLUMNS, FILM_FIELDS
from filmstrata.sources.tables import write_table

DROPPED_ROWS_TABLE = "dropped_rows"
DROP_REASONS = ("no_id", "superseded", "no_title", "bad_date")

# Columns whose casts can fail, and the placeholder strings that represent a missing value.
TYPED_COLUMNS = ("adult", "video", "release_date", "runtime", "vote_count")
_PLACEHOLDER_PATTERN = r"(?i)\A *+(?:nan)? *+\z"


def dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows excluded from silver, with their drop reason (`outcome`) and source location.

    `bronze` must be read directly from Parquet. File path and row index distinguish exact duplicates
    deterministically across retries. Rows are shuffled at most once, and never for a null id or hot key.
    """
    lineage_columns = {
        "source_file": F.col("_metadata.file_path"),
        "source_row": F.col("_metadata.row_index"),
    }
    rows = bronze.withColumns(lineage_columns).select(*BRONZE_COLUMNS, *lineage_columns)
    rows_with_id = rows.filter(F.col("id").isNotNull())
    latest_row_location = F.max_by(
        F.struct(*lineage_columns),
        F.struct(*dict.fromkeys([*LOAD_ORDER, *rows.columns])),
    )
    outcome = (
        F.when(F.col("picked") != F.struct(*lineage_columns), "superseded")
        .when(F.col("title").isNull(), "no_title")
        .when(~is_film(), "bad_date")
    )
    with_latest = with_group_aggregates(
        rows_with_id, find_hot_keys(rows_with_id, ["id"]), picked=latest_row_location
    )
    dropped = with_latest.select(
        *BRONZE_COLUMNS, outcome.alias("outcome"), *lineage_columns
    ).filter(F.col("outcome").isNotNull())
    return dropped.unionByName(
        rows.filter(F.col("id").isNull()).withColumn("outcome", F.lit("no_id"))
    )


def reconcile_loads(bronze: DataFrame, output_dir: str) -> DataFrame:
    """Reconcile row counts per load and write the dropped rows to the `dropped_rows` table in `output_dir`."""
    quarantine = write_table(dropped_rows(bronze), output_dir, DROPPED_ROWS_TABLE)
    outcome = F.col("outcome")
    return (
        quarantine.select("sample_date", "outcome")
        .unionByName(bronze.select("sample_date"), allowMissingColumns=True)
        .groupBy("sample_date")
        .agg(
            F.count_if(outcome.isNull()).alias("bronze_rows"),
            *(F.count_if(outcome == reason).alias(reason) for reason in DROP_REASONS),
            (F.count_if(outcome.isNull()) - F.count(outcome)).alias("kept"),
        )
    )


def count_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count nulls, placeholders, and successful and failed silver casts per load and typed column."""

    def count_cast_outcomes(name: str) -> Column:
        value = F.col(name)
        placeholder_count = F.count_if(value.cast("string").rlike(_PLACEHOLDER_PATTERN))
        converted_count = F.count(CLEANING_RULES[name](value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("nulls"),
            placeholder_count.alias("placeholders"),
            converted_count.alias("converted"),
            (F.count(value) - placeholder_count - converted_count).alias("lost"),
        )

    load_counts = bronze.groupBy("sample_date").agg(
        F.array(*map(count_cast_outcomes, TYPED_COLUMNS)).alias("columns")
    )
    return load_counts.select("sample_date", F.inline("columns"))


def find_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Return the row, load and version counts and the conflicting columns for each duplicate id.

    A column conflicts if and only if its min and max differ or it mixes null and non-null values.
    Unlike collecting the values, this check uses constant memory per id.
    """
    value_columns = [name for name in FILM_FIELDS if name != "id"]
    rows = bronze.filter(F.col("id").isNotNull())

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    versions = (
        rows.withColumn("overview", digest(F.col("overview")))
        .select("id", *value_columns)
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in value_columns}
            ).alias("conflicting_columns"),
        )
    )
    id_counts = rows.groupBy("id").agg(
        F.count("*").alias("row_count"), F.count_distinct("sample_date").alias("loads")
    )
    return id_counts.filter(F.col("row_count") > 1).join(versions, "id")


def find_list_parsing_mismatches(bronze: DataFrame) -> DataFrame:
    """Find names whose counts differ between silver's parsed arrays and the raw list strings.

    The list strings have low cardinality, so they are aggregated first and each is parsed once per rule.
    """
    text_counts = (
        film_list_texts(bronze)
        .groupBy("list_name", "text")
        .agg(F.count("*").alias("films"))
    )
    parsed_lists = explode_rows(
        {"names": split_list_text("text"), "silver": F.col("films"), "exact": F.lit(0)},
        {
            "names": quoted_names(F.col("text")),
            "silver": F.lit(0),
            "exact": F.col("films"),
        },
    )
    return (
        text_counts.select("list_name", parsed_lists)
        .withColumn("name", F.explode("names"))
        .filter(F.col("name") != "")
        .groupBy("list_name", "name")
        .agg(F.sum("silver").alias("silver_count"), F.sum("exact").alias("exact_count"))
        .filter(F.col("silver_count") != F.col("exact_count"))
    )


def sketch_films_per_load(bronze: DataFrame) -> DataFrame:
    """Build a bounded-size HLL sketch of film ids per country and load. New loads only append rows."""
    countries = F.explode(reported_countries(split_list_text("production_countries")))
    film_countries = bronze.filter(F.col("id").isNotNull()).withColumn(
        "country", countries
    )
    sketch_aggs = {"ids": F.hll_sketch_agg("id", SKETCH_PRECISION)}
    return merge_sketches(
        film_countries, ["country", "sample_date"], sketch_aggs, F.hll_union_agg
    )


def estimate_growth(sketches: DataFrame) -> DataFrame:
    """Estimate each country's per-load and cumulative distinct film counts using only the HLL sketches."""
    cumulative_window = Window.partitionBy("country").orderBy("sample_date")
    return sketches.select(
        "country",
        "sample_date",
        F.hll_sketch_estimate("ids").alias("films_in_load"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "films_so_far"
        ),
    )
