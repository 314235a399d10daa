-- uses: latest_rows_per_load
WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT sample_date AS as_of FROM movies_bronze) JOIN latest_rows_per_load ON sample_date <= as_of
    QUALIFY sample_date = max(sample_date) OVER (PARTITION BY as_of, id)
), entries AS (
    SELECT as_of, unnest(string_split(translate(coalesce(production_countries, 'Other'), '[]''', ''), ', ')) AS country
    FROM states
    WHERE title IS NOT NULL
        AND regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(release_date AS DATE) >= DATE '0001-01-01'
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, country)::INTEGER AS place,
    country, count(*) AS count
FROM entries
WHERE country <> ''
GROUP BY as_of, country
QUALIFY place <= 10
