-- The winning rows that have a title and a valid date, still raw.
-- uses: latest_rows
SELECT * FROM latest_rows
WHERE title IS NOT NULL
    AND regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(release_date AS DATE) >= DATE '0001-01-01'
