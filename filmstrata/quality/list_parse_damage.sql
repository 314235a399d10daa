-- uses: films, film_name_links
WITH readings AS (
    SELECT list_name, unnest(names) AS name, false AS exact
    FROM (UNPIVOT films ON genres, production_countries, spoken_languages INTO NAME list_name VALUE names)
    UNION ALL
    SELECT list_name, name, true FROM film_name_links
)
SELECT list_name, name, count(*) FILTER (NOT exact) AS silver_count, count(*) FILTER (exact) AS exact_count
FROM readings
WHERE name <> ''
GROUP BY list_name, name
HAVING silver_count <> exact_count
