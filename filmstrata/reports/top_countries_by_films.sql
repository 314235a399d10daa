-- uses: country_totals
SELECT row_number() OVER (ORDER BY total_movies DESC, country)::INTEGER AS place, country, total_movies AS count
FROM country_totals
QUALIFY place <= 10
