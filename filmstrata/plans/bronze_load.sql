-- uses: loaded_records
SELECT * EXCLUDE (file_path, landed_at, malformed), '2025-03-31' AS sample_date FROM loaded_records
