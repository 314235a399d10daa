WITH cells AS (
    SELECT sample_date,
        unnest(['adult', 'video', 'release_date', 'runtime', 'vote_count']) AS column_name,
        unnest([adult, video, release_date, runtime::VARCHAR, vote_count::VARCHAR]) AS cell
    FROM movies_bronze
), judged AS (
    SELECT *,
        CASE
            WHEN cell IS NULL THEN 'null'
            WHEN lower(trim(cell, ' ')) IN ('', 'nan') THEN 'placeholder'
            WHEN column_name IN ('adult', 'video')
                AND regexp_full_match(cell, '(?i)\s*(true|t|yes|y|1|false|f|no|n|0)\s*') THEN 'converted'
            WHEN column_name = 'release_date' AND regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_cast(cell AS DATE) >= DATE '0001-01-01' THEN 'converted'
            WHEN column_name IN ('runtime', 'vote_count') AND try_cast(cell AS INTEGER) IS NOT NULL THEN 'converted'
            ELSE 'lost'
        END AS fate
    FROM cells
)
SELECT sample_date, column_name,
    count(*) FILTER (fate = 'null') AS nulls, count(*) FILTER (fate = 'placeholder') AS placeholders,
    count(*) FILTER (fate = 'converted') AS converted, count(*) FILTER (fate = 'lost') AS lost
FROM judged
GROUP BY ALL
