-- bronze: bronze_load
-- uses: gold_publish
SELECT 'bronze' AS output_name, count(*) AS row_count, 1 AS finished_in_run FROM movies_bronze
UNION ALL SELECT 'silver', count(*), 2 FROM films
UNION ALL SELECT 'top_countries_by_films', count(*), 2 FROM top_countries_by_films
UNION ALL SELECT 'top_films_by_budget', count(*), 2 FROM top_films_by_budget
UNION ALL SELECT 'top_films_by_revenue', count(*), 2 FROM top_films_by_revenue
UNION ALL SELECT 'releases_per_month', count(*), 2 FROM releases_per_month
UNION ALL SELECT 'top_genre_shares', count(*), 2 FROM top_genre_shares
UNION ALL SELECT 'drama_films_per_year', count(*), 2 FROM drama_films_per_year
UNION ALL SELECT 'top_countries_by_profit', count(*), 2 FROM top_countries_by_profit
