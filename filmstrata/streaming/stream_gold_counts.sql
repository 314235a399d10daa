-- bronze: bronze_with_arrivals
-- uses: country_totals, genre_entries, releases_per_month
SELECT 'country' AS dimension, country AS name, total_movies AS count FROM country_totals
UNION ALL SELECT 'genre', genre, count(*) FROM genre_entries GROUP BY genre
UNION ALL SELECT 'month', month_name, count FROM releases_per_month
