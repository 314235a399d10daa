-- uses: film_rows
WITH lists AS (
    SELECT id, list_name, regexp_extract_all(text, $$'[^']*'|"[^"]*"$$) AS items
    FROM (UNPIVOT film_rows ON genres, production_countries, spoken_languages INTO NAME list_name VALUE text)
    WHERE text = '[' || list_aggr(items, 'string_agg', ', ') || ']'
)
SELECT *
FROM (SELECT id, list_name, generate_subscripts(items, 1)::INTEGER AS position, unnest(items)[2:-2] AS name FROM lists)
WHERE name <> ''
