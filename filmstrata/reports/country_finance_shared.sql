-- uses: films, film_countries
SELECT coalesce(country, 'Other') AS country, count(*) AS films, sum(1 / partners) AS film_share,
    sum(coalesce(budget, 0) / partners) AS budget_share, sum(coalesce(revenue, 0) / partners) AS revenue_share
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS partners FROM films LEFT JOIN film_countries USING (id))
GROUP BY ALL
