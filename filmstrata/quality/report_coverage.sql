-- uses: films
SELECT year, count(*) AS films,
    count(*) FILTER (list_max(production_countries) = '') AS in_no_country,
    count(*) FILTER (production_countries IS NULL) AS filed_as_other,
    count(*) FILTER (coalesce(list_max(genres), '') = '') AS in_no_genre,
    count(*) FILTER (coalesce(budget, 0) <= 0 OR revenue IS NULL) AS false_break_even,
    count(*) FILTER (budget > 0 AND revenue = 0) AS false_total_loss,
    count(*) FILTER (coalesce(budget, 0) <= 0 AND revenue > 0) AS revenue_without_budget
FROM films
GROUP BY year
