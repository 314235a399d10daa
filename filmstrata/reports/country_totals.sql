-- Money and entries per country, each list entry counting its film in full.
-- uses: films
SELECT country, sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
    total_revenue - total_budget AS profit,
    profit / nullif(total_budget, 0) * 100 AS profit_percentage,
    count(*) AS total_movies
FROM (SELECT budget, revenue, unnest(coalesce(production_countries, ['Other'])) AS country FROM films)
WHERE country <> ''
GROUP BY country
