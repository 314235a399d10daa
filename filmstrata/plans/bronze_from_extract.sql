-- The bronze table that the extract's records load into.
-- uses: extract_year_files
SELECT * EXCLUDE (release_year) REPLACE (popularity::FLOAT AS popularity, vote_average::FLOAT AS vote_average),
    '2025-03-31' AS sample_date
FROM extract_year_files
