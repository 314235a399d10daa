"""Detect and merge duplicate films stored under different ids, without pairwise comparisons within a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.casts import digest
from filmstrata.operators.components import connected_components
from filmstrata.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from filmstrata.sources.scratch import materialize

# Cleaned title values that indicate a missing title.
PLACEHOLDER_TITLES = ("", "nan")

# Shorter overviews are boilerplate shared by unrelated films.
MIN_MATCH_OVERVIEW_LENGTH = 40

_BLOCKING_KEY = ("frame", "release_date", "start", "rest", "variant")


def _has_valid_title() -> Column:
    return ~F.col("title").isin(*PLACEHOLDER_TITLES)


def _find_candidate_segments(titles: DataFrame) -> DataFrame:
    """Find the segments where each title may differ from another title with the same release date.

    Titles one edit apart are identical outside a single segment. Each title is segmented twice: as is, and
    assuming a one-character deletion from a segment (`lost` = 1). A segment is kept if the surrounding text
    (`rest`) also occurs in another title. Segment width grows with the square root of the title length to
    avoid quadratic work on long titles.
    """
    title, start = F.col("title"), F.col("start")
    length = F.length(title) - F.col("lost")
    step = F.ceil(2 * F.sqrt(length + 1)).cast("int")
    width = F.col("step") + F.col("lost")
    segments = (
        titles.withColumn("lost", F.explode(F.lit([0, 1])))
        .withColumn("step", step)
        .withColumn("start", F.explode(F.sequence(F.lit(1), length + 1, "step")))
        .withColumns(
            {
                "stretch": title.substr(start, width),
                "rest": F.overlay(title, F.lit(""), start, width),
            }
        )
        .withColumn("frame", F.xxhash64("release_date", length, start, "rest"))
    )
    shared_keys = (
        segments.groupBy("frame")
        .agg((F.min("first_id") < F.max("first_id")).alias("shared"))
        .filter("shared")
    )
    candidates = lookup_join(
        segments,
        materialize(shared_keys, "frames"),
        ["frame"],
        ["first_id"],
        how="semi",
        row_bytes=16,
    )
    return candidates.withColumn("rest", digest(F.col("rest")))


def _lowest_id_within_one_edit(titles: DataFrame) -> DataFrame:
    """Return the lowest matching id for each title that is within one edit of a title with a lower `first_id`.

    Expects distinct (release_date, title, first_id) rows. Each segment is bucketed by its original text (`cut` = 0)
    and by every single-character deletion variant. Within a bucket, the unmodified title matches all others, and
    two variants match if they share a deletion position. Per-bucket minimums are therefore sufficient, and because
    titles are distinct, bucket size is bounded by the alphabet.
    """
    segment = F.col("stretch")
    deletions = F.col("lost")
    delete_pos = F.col("cut")
    variants = (
        _find_candidate_segments(titles)
        .withColumn(
            "cut",
            F.explode(
                F.sequence(deletions, deletions * F.least(F.length(segment), "step"))
            ),
        )
        .withColumn(
            "variant",
            F.when(delete_pos == 0, segment).otherwise(
                F.overlay(segment, F.lit(""), delete_pos, 1)
            ),
        )
    )
    bucket_window = Window.partitionBy(*_BLOCKING_KEY).orderBy("cut")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_same_pos_id = F.min("first_id").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    min_original_id = F.min(F.when(delete_pos == 0, F.col("first_id"))).over(
        full_window
    )
    min_match_id = F.when(
        delete_pos == 0, F.min("first_id").over(full_window)
    ).otherwise(F.least(min_same_pos_id, min_original_id))
    return (
        variants.select("first_id", min_match_id.alias("match_id"))
        .filter(F.col("match_id") < F.col("first_id"))
        .groupBy("first_id")
        .agg(F.min("match_id").alias("match_id"))
    )


def match_titles(films: DataFrame) -> DataFrame:
    """Find films that match a lower-id film with the same release date and a title within edit distance 1.

    `match_id` is the lowest matching id. Identical titles are deduplicated before the search, so its cost
    does not depend on the number of copies.
    """
    join_keys = ["release_date", "title"]
    valid_films = materialize(
        films.filter(_has_valid_title()).select("id", *join_keys), "titled"
    )
    distinct_titles = valid_films.groupBy(*join_keys).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )

    fuzzy_matches = _lowest_id_within_one_edit(distinct_titles).join(
        valid_films.select(
            F.col("id").alias("match_id"), F.col("title").alias("match_title")
        ),
        "match_id",
    )
    matches = (
        distinct_titles.join(fuzzy_matches, "first_id", "left")
        .filter((F.col("copies") > 1) | F.col("match_id").isNotNull())
        .select(
            *join_keys,
            F.coalesce("match_id", "first_id").alias("match_id"),
            F.col("match_id").isNotNull().cast("int").alias("distance"),
            F.coalesce("match_title", "title").alias("match_title"),
        )
    )
    return (
        salted_join(
            valid_films,
            matches,
            find_hot_keys(valid_films, join_keys),
            spread_by=["id"],
        )
        .filter(F.col("match_id") < F.col("id"))
        .select("id", "match_id", "distance", "title", "match_title")
    )


def group_duplicates(films: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Group duplicates into connected components and return each film's `group_id` (lowest id) and `group_size`.

    Two films are connected if they have the same release date and the same title or overview. Connecting each
    film only to the lowest id with that text yields the same components with at most two edges per film.
    Columns listed in `carry` are passed through to the output.
    """
    overview = F.col("overview")
    key_exprs = {
        "title_key": F.when(_has_valid_title(), F.col("title").cast("binary")),
        "overview_key": F.when(
            F.length(overview) >= MIN_MATCH_OVERVIEW_LENGTH, digest(overview)
        ),
    }
    day = F.col("release_date").alias("day")
    keyed_films = materialize(
        films.withColumns(key_exprs).select("id", day, *key_exprs, *carry), "film_keys"
    )
    match_keys = keyed_films.unpivot(
        ["id", "day"], list(key_exprs), "kind", "text"
    ).filter(F.col("text").isNotNull())
    hot_match_keys = find_hot_keys(match_keys, ["text", "kind", "day"])
    edges = (
        with_group_aggregates(match_keys, hot_match_keys, first_id=F.min("id"))
        .select("id", "first_id")
        .toDF("a", "b")
    )

    non_root_members = connected_components(edges).toDF("id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    hot_group_keys = find_hot_keys(non_root_members, ["group_id"])
    members = salted_join(
        non_root_members, group_sizes, hot_group_keys, spread_by=["id"]
    ).unionByName(group_sizes.withColumn("id", F.col("group_id")))
    group_exprs = {
        "group_id": F.coalesce("group_id", "id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return (
        keyed_films.join(members, "id", "left")
        .withColumns(group_exprs)
        .select("id", *group_exprs, *carry)
    )


def merge_duplicates(films: DataFrame) -> DataFrame:
    """Merge each group of two or more duplicates into one canonical record keyed by `group_id`.

    Each column takes its value from the most recently loaded record that has a valid one. Ties within
    a load are broken by the highest id.
    """
    validity_checks = {"title": _has_valid_title()} | {
        name: F.col(name) > 0 for name in ("budget", "revenue", "runtime")
    }
    recency = F.struct("sample_date", "id")
    return (
        group_duplicates(films, carry=["release_date", "sample_date", *validity_checks])
        .filter(F.col("group_size") > 1)
        .groupBy("group_id", "release_date")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.max_by(name, F.when(is_valid, recency)).alias(name)
                for name, is_valid in validity_checks.items()
            ),
        )
    )
