-- uses: file_outcomes, loaded_records
SELECT file_path, outcome, count(malformed) AS records, count(*) FILTER (malformed) AS malformed_records
FROM file_outcomes LEFT JOIN loaded_records USING (file_path)
GROUP BY ALL
