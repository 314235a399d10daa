-- uses: latest_rows, film_rows
WITH stages AS (
    SELECT sample_date, id, title, 'bronze' AS stage FROM movies_bronze
    UNION ALL SELECT sample_date, id, title, 'picked' FROM latest_rows
    UNION ALL SELECT sample_date, id, title, 'kept' FROM film_rows
)
SELECT sample_date,
    count(*) FILTER (stage = 'bronze') AS bronze_rows,
    count(*) FILTER (id IS NULL) AS no_id,
    count(id) FILTER (stage = 'bronze') - count(*) FILTER (stage = 'picked') AS superseded,
    count(*) FILTER (stage = 'picked' AND title IS NULL) AS no_title,
    count(title) FILTER (stage = 'picked') - count(*) FILTER (stage = 'kept') AS bad_date,
    count(*) FILTER (stage = 'kept') AS kept
FROM stages
GROUP BY sample_date
