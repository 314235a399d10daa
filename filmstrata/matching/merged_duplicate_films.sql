-- uses: films, duplicate_film_groups
SELECT group_id, release_date, count(*) AS entries,
    first(title ORDER BY sample_date DESC, id DESC) FILTER (title NOT IN ('', 'nan')) AS title,
    first(budget ORDER BY sample_date DESC, id DESC) FILTER (budget > 0) AS budget,
    first(revenue ORDER BY sample_date DESC, id DESC) FILTER (revenue > 0) AS revenue,
    first(runtime ORDER BY sample_date DESC, id DESC) FILTER (runtime > 0) AS runtime
FROM films JOIN duplicate_film_groups USING (id)
GROUP BY group_id, release_date
HAVING count(*) > 1
