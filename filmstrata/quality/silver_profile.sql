-- The relation films holds the two scores widened to doubles; silver stores them as floats.
-- uses: films
WITH described AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS position,
        CASE
            WHEN column_name IN ('popularity', 'average_vote') THEN 'float'
            WHEN column_type = 'VARCHAR[]' THEN 'array<string>'
            WHEN column_type = 'VARCHAR' THEN 'string'
            WHEN column_type = 'INTEGER' THEN 'int'
            ELSE lower(column_type)
        END AS data_type
    FROM (DESCRIBE films)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM films) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
)
SELECT column_name, position, data_type,
    (SELECT count(*) FROM films) AS total_rows,
    count(*) OVER ()::INTEGER AS total_columns,
    non_null_count,
    (SELECT count(*) FROM films) - non_null_count AS null_count
FROM described JOIN filled USING (column_name)
