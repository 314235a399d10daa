-- uses: detail_answers
WITH seen AS (
    SELECT fetched_at, unnest(json_keys(answer)) AS key_name, unnest(json_type(answer, '$.*')) AS kind
    FROM detail_answers
), fields AS (
    SELECT true AS is_field, unnest([
        'adult', 'budget', 'genres', 'id', 'overview', 'popularity', 'production_countries', 'release_date',
        'revenue', 'runtime', 'spoken_languages', 'status', 'title', 'video', 'vote_average', 'vote_count'
    ]) AS key_name
)
SELECT key_name, is_field IS NOT NULL AS expected, count(kind) AS present,
    count(*) FILTER (kind = 'NULL') AS null_values,
    (SELECT count(answer) FROM detail_answers) - count(kind) AS absent,
    make_timestamp(epoch_us(min(fetched_at))) AS first_seen, make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM seen FULL JOIN fields USING (key_name)
GROUP BY key_name, is_field
