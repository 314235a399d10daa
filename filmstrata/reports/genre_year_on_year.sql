-- uses: film_genres
WITH counts AS (
    SELECT genre, year, count(id) AS films
    FROM (SELECT genre, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM film_genres GROUP BY genre)
    LEFT JOIN film_genres USING (genre, year)
    GROUP BY ALL
)
SELECT genre, year, films,
    films - lag(films) OVER in_order AS film_change,
    100 * film_change / nullif(lag(films) OVER in_order, 0) AS change_pct,
    (sum(films) OVER in_order)::BIGINT AS films_to_date
FROM counts
WINDOW in_order AS (PARTITION BY genre ORDER BY year)
