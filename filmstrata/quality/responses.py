"""Audits of the landed API responses that detect silent data loss in the extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from filmstrata.functions.casts import to_iso_date
from filmstrata.functions.lists import concat_matching_names
from filmstrata.operators.latest import latest_per_key
from filmstrata.plans.details import latest_details
from filmstrata.plans.listings import resolve_pagination
from filmstrata.plans.silver import CLEANING_RULES
from filmstrata.schemas import FILM_FIELDS, detail_body_schema, listing_body_schema
from filmstrata.sources.responses import RESPONSE_ORDER, parse_bodies, usable_responses

RECONCILED_FIELDS = ("budget", "release_date", "revenue", "status", "title")


def sample_listings(responses: DataFrame) -> DataFrame:
    """Return the fetch time and first film (null if none) of each release year's latest usable first page."""
    pages = usable_responses(
        responses.filter(F.col("page") == 1), listing_body_schema("id", "popularity")
    )
    page_columns = ["release_year", "crawl_id", "request_id", "fetched_at"]
    first_entries = pages.select(
        *page_columns, F.slice("body.results", 1, 1).alias("head")
    )
    return latest_per_key(first_entries, ["release_year"], RESPONSE_ORDER).select(
        *page_columns, F.inline_outer("head")
    )


def audit_crawls(responses: DataFrame) -> DataFrame:
    """Report each crawl's pagination progress and stop reason: 'complete', 'failed_page' or 'missing_page'."""
    pages = resolve_pagination(responses)
    is_traversed = F.col("walked")
    stop_reason = (
        F.when(F.bool_or(is_traversed & ~F.col("leads_on")), "complete")
        .when(F.bool_or(F.col("reached") & ~F.col("usable")), "failed_page")
        .otherwise("missing_page")
    )

    # Count page-level metrics on each page's first entry, so that the same pass can also count distinct ids.
    entries = pages.select(
        "*",
        F.posexplode_outer(F.when(is_traversed, F.col("results.id"))).alias(
            "index", "id"
        ),
    )
    return entries.groupBy("crawl_id", "release_year").agg(
        F.count_if(is_traversed & (F.zeroifnull("index") == 0)).alias("pages_walked"),
        F.max(F.when(F.col("page") == 1, F.col("total_pages"))).alias(
            "pages_announced"
        ),
        F.count_if(F.col("usable") & ~is_traversed).alias("pages_unused"),
        F.count("index").alias("entries"),
        F.count_distinct("id").alias("distinct_ids"),
        stop_reason.alias("ending"),
    )


def find_missing_details(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Find listed films that have no usable detail response, with their listing and request counts."""
    requests = (
        parse_bodies(responses, detail_body_schema("id"))
        .select("movie_id", *RESPONSE_ORDER, "http_status", "usable")
        .distinct()
    )
    attempts = requests.groupBy("movie_id").agg(
        F.bool_or("usable").alias("answered"),
        F.count("*").alias("attempts"),
        F.max_by("http_status", F.struct(*RESPONSE_ORDER)).alias("last_status"),
    )
    entries_by_film = entries.filter(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("movie_id")
    )
    return (
        entries_by_film.agg(F.count("*").alias("times_listed"))
        .join(attempts, "movie_id", "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .select(
            "movie_id",
            "times_listed",
            F.zeroifnull("attempts").alias("attempts"),
            "last_status",
        )
    )


def measure_extract_yield(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the listing entries and films included in the extract per release year.

    `films_of_other_years` counts films written under their listing year whose release date is in another year.
    """
    detail_year = F.year(to_iso_date(F.col("release_date"))).alias("own_year")
    details = latest_details(responses, ["release_date"]).select(
        "movie_id", detail_year
    )
    entry_counts = entries.groupBy("release_year", "id").agg(
        F.count("*").alias("entries")
    )
    return (
        entry_counts.join(details, F.col("id") == F.col("movie_id"), "left")
        .groupBy("release_year")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum(F.nvl2("movie_id", "entries", F.lit(0))).alias("records"),
            F.count("id").alias("listed_films"),
            F.count("movie_id").alias("extracted_films"),
            F.count_if(F.col("own_year") != F.col("release_year")).alias(
                "films_of_other_years"
            ),
        )
    )


def count_detail_keys(responses: DataFrame) -> DataFrame:
    """Return present, null and absent counts and first/last seen times per top-level key of the usable detail bodies.

    There are few distinct key sets, so requests are aggregated by key set before the keys are exploded.
    """
    bodies = usable_responses(responses, MapType(StringType(), StringType()))
    null_keys = F.map_keys(F.map_filter("body", lambda _, value: value.isNull()))
    key_set_counts = (
        bodies.select(
            "request_id",
            "fetched_at",
            F.map_keys("body").alias("keys"),
            null_keys.alias("null_keys"),
        )
        .distinct()
        .groupBy("keys", "null_keys")
        .agg(
            F.count("*").alias("requests"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    total_requests = key_set_counts.agg(F.zeroifnull(F.sum("requests"))).scalar()
    expected_keys = responses.sparkSession.tvf.explode(F.lit(list(FILM_FIELDS))).toDF(
        "key_name"
    )
    is_null = F.array_contains("null_keys", F.col("key_name"))
    return (
        key_set_counts.withColumn("key_name", F.explode_outer("keys"))
        .filter(F.col("key_name").isNotNull())
        .unionByName(expected_keys, allowMissingColumns=True)
        .groupBy("key_name")
        .agg(
            F.zeroifnull(F.sum("requests")).alias("present"),
            F.zeroifnull(F.sum(F.when(is_null, F.col("requests")))).alias(
                "null_values"
            ),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .select(
            "key_name",
            F.col("key_name").isin(*FILM_FIELDS).alias("expected"),
            "present",
            "null_values",
            (total_requests - F.col("present")).alias("absent"),
            "first_seen",
            "last_seen",
        )
    )


def reconcile_with_source(films: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare silver with the cleaned latest details by id, reporting missing records and mismatched fields."""
    cleaned_columns = {
        name: CLEANING_RULES[name](F.col(name))
        for name in RECONCILED_FIELDS
        if name in CLEANING_RULES
    }
    values = F.struct(*RECONCILED_FIELDS)
    details = latest_details(responses, RECONCILED_FIELDS).withColumns(cleaned_columns)
    joined = films.select("id", values.alias("silver")).join(
        details.select(F.col("movie_id").alias("id"), values.alias("source")),
        "id",
        "full",
    )
    silver, source = F.col("silver"), F.col("source")
    state = (
        F.when(silver.isNull(), "source_only")
        .when(source.isNull(), "silver_only")
        .when(silver == source, "same")
        .otherwise("differs")
    )
    mismatches = concat_matching_names(
        {name: ~silver[name].eqNullSafe(source[name]) for name in RECONCILED_FIELDS}
    )
    return joined.select(
        "id",
        state.alias("state"),
        F.when(silver != source, mismatches).alias("differing_fields"),
    )
