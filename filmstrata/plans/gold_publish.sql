-- uses: top_countries_by_films, top_films_by_budget, top_films_by_revenue, releases_per_month
-- uses: top_genre_shares, drama_films_per_year, top_countries_by_profit
SELECT 'top_countries_by_films' AS report, place, country AS label, count::DOUBLE AS value FROM top_countries_by_films
UNION ALL SELECT 'top_films_by_budget', place, title, budget FROM top_films_by_budget
UNION ALL SELECT 'top_films_by_revenue', place, title, revenue FROM top_films_by_revenue
UNION ALL SELECT 'releases_per_month', place, month_name, count FROM releases_per_month
UNION ALL SELECT 'top_genre_shares', place, genre, share_pct FROM top_genre_shares
UNION ALL SELECT 'top_countries_by_profit', place, country, profit_percentage FROM top_countries_by_profit
UNION ALL
SELECT 'drama_films_per_year', row_number() OVER (ORDER BY year)::INTEGER, year::VARCHAR, count
FROM drama_films_per_year
