-- uses: film_genres
WITH years AS (
    SELECT genre, unnest(generate_series(1970, 2024)) AS year
    FROM (SELECT DISTINCT genre FROM film_genres WHERE year BETWEEN 1970 AND 2024)
), lines AS (
    SELECT genre, regr_slope(level, year) AS slope, regr_intercept(level, year) AS intercept
    FROM (
        SELECT genre, year, ln(1 + count(id)) AS level
        FROM years LEFT JOIN film_genres USING (genre, year)
        GROUP BY ALL
    )
    GROUP BY genre
)
SELECT genre, year, greatest(exp(intercept + slope * year) - 1, 0) AS predicted_films, exp(slope) AS growth_factor
FROM (SELECT *, unnest([2025, 2026, 2027]) AS year FROM lines)
