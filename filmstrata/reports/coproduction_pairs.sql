-- uses: films, film_countries
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS size FROM film_countries
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films,
    sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
    count(*) * (SELECT count(DISTINCT id) FROM film_countries) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b USING (id) JOIN films USING (id)
WHERE a.country < b.country
GROUP BY a.country, b.country, a.size, b.size
