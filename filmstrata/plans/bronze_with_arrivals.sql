-- All loaded and all delivered rows.
SELECT * FROM movies_bronze
UNION ALL
SELECT * EXCLUDE (arrived_at) FROM bronze_arrivals
