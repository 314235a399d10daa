"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans.silver import read_films
from filmstrata.reports import finance, gold, networks, ratings, trends
from filmstrata.sources.tables import read_listing_pages


def top_countries_by_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten production countries by film count."""
    return gold.rank_countries_by_films(read_films(spark, data_dir))


def top_films_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by budget."""
    return gold.rank_films(read_films(spark, data_dir), by="budget")


def top_films_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by revenue."""
    return gold.rank_films(read_films(spark, data_dir), by="revenue")


def releases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per calendar month across all years, in descending order of count."""
    return gold.count_by_month(read_films(spark, data_dir))


def top_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common genres, each with its share of the top-five total."""
    return gold.rank_genres(read_films(spark, data_dir))


def drama_films_per_year(
    spark: SparkSession, data_dir: str, genre: str = "Drama"
) -> DataFrame:
    """Count films of the given genre per release year."""
    return gold.count_genre_by_year(read_films(spark, data_dir), genre)


def top_countries_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten production countries by profit percentage, with their totals."""
    return gold.rank_countries_by_profit(read_films(spark, data_dir))


def example_genres_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genre chart's example counts with the actual catalogue counts."""
    return gold.compare_example_genres(read_films(spark, data_dir))


def genre_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled film counts per genre and year, with the year-on-year change."""
    return trends.compare_genre_years(read_films(spark, data_dir))


def genre_release_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each genre's yearly release count three years ahead."""
    return trends.forecast_genre_releases(read_films(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release counts by year and month, with each year's total and busiest month."""
    return trends.pivot_releases_by_month(read_films(spark, data_dir))


def language_shares_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spoken language's share of films per decade."""
    return trends.compute_language_shares(read_films(spark, data_dir))


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten films with the largest gain in listed popularity for each week."""
    return trends.rank_popularity_gains(read_listing_pages(spark, data_dir))


def finance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts and financials by country, genre and decade; subtotals count each film once."""
    return finance.build_finance_cube(read_films(spark, data_dir))


def country_finance_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts and financials by country, allocating co-productions evenly."""
    return finance.allocate_finances_by_country(read_films(spark, data_dir))


def top_films_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by revenue for each genre and year."""
    return finance.rank_films_by_revenue(read_films(spark, data_dir))


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-rated films per genre, with ratings weighted by vote count."""
    return ratings.rank_by_rating(read_films(spark, data_dir))


def budget_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute financial returns by budget decile."""
    return finance.compare_budget_deciles(read_films(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric film measures."""
    return finance.correlate_measures(read_films(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-producing countries, with their financials and lift."""
    return networks.compute_country_pair_lift(read_films(spark, data_dir))


def country_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's centrality in the co-production network."""
    return networks.score_country_influence(read_films(spark, data_dir))


def frequent_name_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from genres, countries and languages."""
    return networks.mine_frequent_itemsets(read_films(spark, data_dir))
