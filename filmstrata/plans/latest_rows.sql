-- The winning bronze row of every id.
-- uses: latest_rows_per_load
SELECT * FROM latest_rows_per_load
QUALIFY sample_date = max(sample_date) OVER (PARTITION BY id)
