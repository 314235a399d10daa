-- bronze: bronze_from_extract
-- uses: gold_publish, extract_year_files, films
SELECT * FROM gold_publish
UNION ALL SELECT 'stage_rows', 1, 'extracted', count(*) FROM extract_year_files
UNION ALL SELECT 'stage_rows', 2, 'bronze', count(*) FROM movies_bronze
UNION ALL SELECT 'stage_rows', 3, 'silver', count(*) FROM films
