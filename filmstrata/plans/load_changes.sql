-- uses: latest_rows_per_load
WITH steps AS (
    SELECT sample_date AS this_load, lag(sample_date) OVER (ORDER BY sample_date) AS load_before
    FROM (SELECT DISTINCT sample_date FROM movies_bronze)
    QUALIFY load_before IS NOT NULL
), newer AS (
    SELECT * FROM steps JOIN latest_rows_per_load ON sample_date = this_load
), older AS (
    SELECT * FROM steps JOIN latest_rows_per_load ON sample_date = load_before
), compared AS (
    SELECT this_load AS sample_date, id,
        CASE WHEN older.id IS NULL THEN 'added' WHEN newer.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        CASE WHEN older.id = newer.id THEN concat_ws(',',
            if(newer.budget IS DISTINCT FROM older.budget, 'budget', NULL),
            if(newer.genres IS DISTINCT FROM older.genres, 'genres', NULL),
            if(newer.production_countries IS DISTINCT FROM older.production_countries, 'production_countries', NULL),
            if(newer.release_date IS DISTINCT FROM older.release_date, 'release_date', NULL),
            if(newer.revenue IS DISTINCT FROM older.revenue, 'revenue', NULL),
            if(newer.status IS DISTINCT FROM older.status, 'status', NULL),
            if(newer.title IS DISTINCT FROM older.title, 'title', NULL)
        ) END AS changed_columns
    FROM newer FULL JOIN older USING (this_load, id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
