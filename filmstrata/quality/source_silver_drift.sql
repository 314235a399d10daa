-- uses: films, latest_details
WITH source AS (
    SELECT movie_id AS id, budget, revenue, lower(trim(status, ' ')) AS status, lower(trim(title, ' ')) AS title,
        CASE
            WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE)
        END AS release_date
    FROM latest_details
), compared AS (
    SELECT id, films.id IS NULL AS source_only, source.id IS NULL AS silver_only,
        concat_ws(',',
            if(films.budget IS DISTINCT FROM source.budget, 'budget', NULL),
            if(films.release_date IS DISTINCT FROM source.release_date, 'release_date', NULL),
            if(films.revenue IS DISTINCT FROM source.revenue, 'revenue', NULL),
            if(films.status IS DISTINCT FROM source.status, 'status', NULL),
            if(films.title IS DISTINCT FROM source.title, 'title', NULL)
        ) AS fields
    FROM films FULL JOIN source USING (id)
)
SELECT id,
    CASE
        WHEN source_only THEN 'source_only' WHEN silver_only THEN 'silver_only' WHEN fields = '' THEN 'same'
        ELSE 'differs'
    END AS state,
    CASE WHEN state = 'differs' THEN fields END AS differing_fields
FROM compared
