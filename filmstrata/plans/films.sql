-- Silver, with its lists as lists.
-- uses: film_rows
SELECT
    CASE
        WHEN regexp_full_match(adult, '(?i)\s*(true|t|yes|y|1)\s*') THEN true
        WHEN regexp_full_match(adult, '(?i)\s*(false|f|no|n|0)\s*') THEN false
    END AS adult,
    budget,
    string_split(translate(genres, '[]''', ''), ', ') AS genres,
    id,
    overview,
    popularity::DOUBLE AS popularity,
    string_split(translate(production_countries, '[]''', ''), ', ') AS production_countries,
    released AS release_date,
    revenue,
    try_cast(runtime AS INTEGER) AS runtime,
    string_split(translate(spoken_languages, '[]''', ''), ', ') AS spoken_languages,
    lower(trim(status, ' ')) AS status,
    lower(trim(title, ' ')) AS title,
    CASE
        WHEN regexp_full_match(video, '(?i)\s*(true|t|yes|y|1)\s*') THEN true
        WHEN regexp_full_match(video, '(?i)\s*(false|f|no|n|0)\s*') THEN false
    END AS video,
    vote_average::DOUBLE AS average_vote,
    try_cast(vote_count AS INTEGER) AS total_votes,
    sample_date,
    monthname(released) AS month_name,
    year(released)::INTEGER AS year,
    CASE
        WHEN budget > 0 AND revenue IS NOT NULL
        THEN (sign(profit) * ((abs(profit) * 20000 + budget) // (2 * budget::HUGEINT)))::DOUBLE / 100
        ELSE 0
    END AS profit_percentage
FROM (SELECT *, try_cast(release_date AS DATE) AS released, revenue::HUGEINT - budget AS profit FROM film_rows)
