WITH added AS (
    SELECT * EXCLUDE (arrived_at) FROM bronze_arrivals
    EXCEPT
    SELECT * FROM movies_bronze
)
SELECT sample_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM (SELECT sample_date, false AS is_new FROM movies_bronze UNION ALL SELECT sample_date, true FROM added)
GROUP BY sample_date
