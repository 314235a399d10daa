-- Each film's latest usable response, with its lists as lists.
-- uses: detail_answers
SELECT
    movie_id,
    (answer ->> 'adult')::BOOLEAN AS adult,
    (answer ->> 'budget')::BIGINT AS budget,
    [name FOR name IN (answer ->> '$.genres[*].name') IF name IS NOT NULL] AS genres,
    (answer ->> 'id')::BIGINT AS id,
    answer ->> 'overview' AS overview,
    (answer ->> 'popularity')::DOUBLE AS popularity,
    [name FOR name IN (answer ->> '$.production_countries[*].name') IF name IS NOT NULL] AS production_countries,
    answer ->> 'release_date' AS release_date,
    (answer ->> 'revenue')::BIGINT AS revenue,
    (answer ->> 'runtime')::BIGINT AS runtime,
    [name FOR name IN (answer ->> '$.spoken_languages[*].name') IF name IS NOT NULL] AS spoken_languages,
    answer ->> 'status' AS status,
    answer ->> 'title' AS title,
    (answer ->> 'video')::BOOLEAN AS video,
    (answer ->> 'vote_average')::DOUBLE AS vote_average,
    (answer ->> 'vote_count')::BIGINT AS vote_count
FROM detail_answers
WHERE answer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, request_id DESC) = 1
