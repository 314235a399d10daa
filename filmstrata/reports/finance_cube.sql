-- uses: films, film_genres
WITH countries AS (
    SELECT *
    FROM (SELECT id, unnest(coalesce(production_countries, ['Other'])) AS country FROM films)
    WHERE country <> ''
), memberships AS (
    SELECT DISTINCT id, budget, revenue, country, genre, decade
    FROM (SELECT id, budget, revenue, year // 10 * 10 AS decade FROM films)
    LEFT JOIN countries USING (id)
    LEFT JOIN film_genres USING (id)
    GROUP BY id, budget, revenue, CUBE (country, genre, decade)
)
SELECT country, genre, decade, count(*) AS films,
    sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
    (total_revenue - total_budget) / nullif(total_budget, 0) * 100 AS profit_percentage
FROM memberships
GROUP BY country, genre, decade
