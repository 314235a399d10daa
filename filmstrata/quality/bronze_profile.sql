WITH described AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS position,
        lower(replace(column_type, 'VARCHAR', 'STRING')) AS data_type
    FROM (DESCRIBE movies_bronze)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM movies_bronze) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
)
SELECT column_name, position, data_type, true AS nullable,
    (SELECT count(*) FROM movies_bronze) AS total_rows,
    count(*) OVER ()::INTEGER AS total_columns,
    non_null_count,
    (SELECT count(*) FROM movies_bronze) - non_null_count AS null_count
FROM described JOIN filled USING (column_name)
