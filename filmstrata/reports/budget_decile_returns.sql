-- uses: films
WITH ranked AS (
    SELECT *, ((row_number() OVER (ORDER BY budget, id) - 1) * 10 // count(*) OVER () + 1)::INTEGER AS decile
    FROM films
    WHERE budget > 0 AND revenue > 0
)
SELECT decile, count(*) AS films, min(budget) AS min_budget, max(budget) AS max_budget,
    sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
    count(*) FILTER (revenue > budget) AS profitable_films, median(profit_percentage) AS median_profit_percentage
FROM ranked
GROUP BY decile
