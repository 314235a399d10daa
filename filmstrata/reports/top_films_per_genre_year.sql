-- uses: films, film_genres
SELECT genre, year, row_number() OVER (PARTITION BY genre, year ORDER BY revenue DESC, id)::INTEGER AS place,
    id, title, revenue, profit_percentage,
    100 * revenue::DOUBLE / sum(revenue) OVER (PARTITION BY genre, year) AS revenue_share_pct
FROM films JOIN film_genres USING (id, year)
WHERE revenue > 0
QUALIFY place <= 10
