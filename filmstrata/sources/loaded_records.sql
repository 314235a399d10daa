-- The typed records of the loaded files.
-- uses: file_records, file_outcomes
WITH named AS (
    SELECT file_path, landed_at, len(cells) <> len(header) AS ragged,
        cells[list_position(header, 'adult')] AS adult,
        cells[list_position(header, 'budget')] AS budget,
        cells[list_position(header, 'genres')] AS genres,
        cells[list_position(header, 'id')] AS id,
        cells[list_position(header, 'overview')] AS overview,
        cells[list_position(header, 'popularity')] AS popularity,
        cells[list_position(header, 'production_countries')] AS production_countries,
        cells[list_position(header, 'release_date')] AS release_date,
        cells[list_position(header, 'revenue')] AS revenue,
        cells[list_position(header, 'runtime')] AS runtime,
        cells[list_position(header, 'spoken_languages')] AS spoken_languages,
        cells[list_position(header, 'status')] AS status,
        cells[list_position(header, 'title')] AS title,
        cells[list_position(header, 'video')] AS video,
        cells[list_position(header, 'vote_average')] AS vote_average,
        cells[list_position(header, 'vote_count')] AS vote_count
    FROM file_records JOIN file_outcomes USING (file_path)
    WHERE outcome = 'loaded' AND record_no > 0
), typed AS (
    SELECT list_count([budget, id, revenue, runtime, vote_count, popularity, vote_average]) AS filled, * REPLACE (
        try_cast(regexp_extract(budget, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS budget,
        try_cast(regexp_extract(id, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS id,
        try_cast(regexp_extract(revenue, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS revenue,
        try_cast(regexp_extract(runtime, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS runtime,
        try_cast(regexp_extract(vote_count, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS vote_count,
        try_cast(regexp_extract(popularity, '^[-+.0-9eE]+$') AS FLOAT)::DOUBLE AS popularity,
        try_cast(regexp_extract(vote_average, '^[-+.0-9eE]+$') AS FLOAT)::DOUBLE AS vote_average
    )
    FROM named
)
SELECT * EXCLUDE (ragged, filled),
    ragged OR list_count([budget, id, revenue, runtime, vote_count, popularity, vote_average]) < filled AS malformed
FROM typed
