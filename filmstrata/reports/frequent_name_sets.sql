-- Frequent sets grow one item at a time, in order of the items.
-- uses: films
WITH RECURSIVE items AS (
    SELECT DISTINCT id, kind || '=' || name AS item
    FROM (
        SELECT id, 'genre' AS kind, unnest(genres) AS name FROM films
        UNION ALL SELECT id, 'country', unnest(production_countries) FROM films
        UNION ALL SELECT id, 'language', unnest(spoken_languages) FROM films
    )
    WHERE name <> ''
), grown AS (
    SELECT id, []::VARCHAR[] AS members, count(*) OVER () AS all_films FROM films
    UNION ALL
    SELECT id, list_append(members, item), all_films
    FROM grown JOIN items USING (id)
    WHERE item > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, item) >= greatest(2, all_films / 200)
)
SELECT list_aggr(members, 'string_agg', '|') AS item_set, len(members)::INTEGER AS set_size, count(*) AS films
FROM grown
WHERE len(members) > 0
GROUP BY members
