"""Trends in releases, languages and popularity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.lists import distinct_names
from filmstrata.functions.money import percentage_of
from filmstrata.functions.times import MONTH_NAMES, decade, utc_week_start
from filmstrata.operators.ranking import top_k_per_group
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR, listing_body_schema
from filmstrata.sources.responses import usable_responses


def _count_films_per_genre_year(films: DataFrame) -> DataFrame:
    genres = films.select(F.explode(distinct_names("genres")).alias("genre"), "year")
    return genres.groupBy("genre", "year").agg(F.count("*").alias("films"))


def compare_genre_years(films: DataFrame) -> DataFrame:
    """Count films for every year from each genre's first to its last, with the year-on-year change.

    The windows run over pre-aggregated counts, so each partition has one row per year regardless of genre size.
    """
    genre_window = Window.partitionBy("genre").orderBy("year")
    gap_filled = (
        _count_films_per_genre_year(films)
        .withColumn("until", F.coalesce(F.lead("year").over(genre_window) - 1, "year"))
        .select(
            "genre",
            "films",
            F.posexplode(F.sequence("year", "until")).alias("years_later", "year"),
        )
        .select(
            "genre",
            "year",
            F.when(F.col("years_later") == 0, F.col("films"))
            .otherwise(0)
            .alias("films"),
        )
    )
    previous = F.lag("films").over(genre_window)
    change = F.col("films") - previous
    return gap_filled.withColumns(
        {
            "film_change": change,
            "change_pct": percentage_of(change, previous),
            "films_to_date": F.sum("films").over(genre_window),
        }
    )


def forecast_genre_releases(
    films: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    years_ahead: int = 3,
) -> DataFrame:
    """Forecast each genre's yearly count by least-squares regression of ln(1 + count) on the year.

    Years are centred on the midpoint of the range. The fit then reduces to two sums to which
    years without films contribute zero, so those years are accounted for without gap filling.
    """
    num_years = last_year - first_year + 1
    offset = F.col("year") - (first_year + last_year) / 2
    sum_squared_offsets = num_years * (num_years**2 - 1) / 12
    coefficients = (
        _count_films_per_genre_year(
            films.filter(F.col("year").between(first_year, last_year))
        )
        .groupBy("genre")
        .agg(
            (F.sum(F.log1p("films")) / num_years).alias("level"),
            F.zeroifnull(
                F.try_divide(
                    F.sum(offset * F.log1p("films")), F.lit(sum_squared_offsets)
                )
            ).alias("slope"),
        )
    )
    return coefficients.withColumn(
        "year",
        F.explode(F.sequence(F.lit(last_year + 1), F.lit(last_year + years_ahead))),
    ).select(
        "genre",
        "year",
        F.greatest(F.expm1(F.col("level") + F.col("slope") * offset), F.lit(0.0)).alias(
            "predicted_films"
        ),
        F.exp("slope").alias("growth_factor"),
    )


def pivot_releases_by_month(films: DataFrame) -> DataFrame:
    """Pivot each year's release counts into month columns, adding the total and busiest month (earliest on ties)."""
    month_columns = [name.lower() for name in MONTH_NAMES]
    month = F.month("release_date")
    pivoted = films.groupBy("year").agg(
        *(
            F.count_if(month == number).alias(column)
            for number, column in enumerate(month_columns, start=1)
        ),
        F.count("*").alias("total"),
    )
    busiest_month = F.array_position(
        F.array(*month_columns), F.greatest(*month_columns)
    ).cast("int")
    return pivoted.withColumn(
        "busiest_month", F.element_at(F.lit(list(MONTH_NAMES)), busiest_month)
    )


def compute_language_shares(films: DataFrame) -> DataFrame:
    """Count films per decade and spoken language, with their share of the decade's films that list any language."""
    languages = distinct_names("spoken_languages")
    counts = (
        films.select(
            decade(F.col("year")).alias("decade"),
            F.size(languages).alias("languages"),
            F.posexplode(languages).alias("index", "spoken_language"),
        )
        .groupBy("decade", "spoken_language")
        .agg(
            F.count("*").alias("films"),
            F.count_if(F.col("languages") == 1).alias("only_language_films"),
            F.count_if(F.col("index") == 0).alias("named_first"),
        )
    )
    # Each film has exactly one language at index 0, so these counts sum to the decade's film count.
    decade_total = F.sum("named_first").over(Window.partitionBy("decade"))
    return counts.withColumn(
        "share_pct", percentage_of(F.col("films"), decade_total)
    ).drop("named_first")


def rank_popularity_gains(listing_responses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` films per UTC week by week-on-week gain in maximum listed popularity."""
    weekly_popularity = (
        usable_responses(listing_responses, listing_body_schema("id", "popularity"))
        .select(utc_week_start("fetched_at").alias("week_start"), "body.results")
        .select("week_start", F.inline_outer("results"))
        .filter(F.col("id").isNotNull() & F.col("popularity").isNotNull())
        .groupBy("id", "week_start")
        .agg(F.max("popularity").alias("popularity"))
    )
    film_window = Window.partitionBy("id").orderBy("week_start")
    has_previous_week = (
        F.datediff("week_start", F.lag("week_start").over(film_window)) == 7
    )
    gains = (
        weekly_popularity.withColumn(
            "previous_popularity",
            F.when(has_previous_week, F.lag("popularity").over(film_window)),
        )
        .withColumn(
            "gain", F.round(F.col("popularity") - F.col("previous_popularity"), 3)
        )
        .filter(F.col("gain") > 0)
    )
    top_gains = top_k_per_group(gains, ["week_start"], [F.desc("gain"), "id"], k)
    return top_gains.select(
        "week_start", "place", "id", "popularity", "previous_popularity", "gain"
    )
