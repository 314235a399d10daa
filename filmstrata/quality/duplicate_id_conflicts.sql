SELECT id, count(*) AS row_count, count(DISTINCT sample_date) AS loads,
    count(DISTINCT (
        adult, budget, genres, overview, popularity, production_countries, release_date, revenue, runtime,
        spoken_languages, status, title, video, vote_average, vote_count
    )) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [adult]) > 1 THEN 'adult' END,
        CASE WHEN count(DISTINCT [budget]) > 1 THEN 'budget' END,
        CASE WHEN count(DISTINCT [genres]) > 1 THEN 'genres' END,
        CASE WHEN count(DISTINCT [overview]) > 1 THEN 'overview' END,
        CASE WHEN count(DISTINCT [popularity]) > 1 THEN 'popularity' END,
        CASE WHEN count(DISTINCT [production_countries]) > 1 THEN 'production_countries' END,
        CASE WHEN count(DISTINCT [release_date]) > 1 THEN 'release_date' END,
        CASE WHEN count(DISTINCT [revenue]) > 1 THEN 'revenue' END,
        CASE WHEN count(DISTINCT [runtime]) > 1 THEN 'runtime' END,
        CASE WHEN count(DISTINCT [spoken_languages]) > 1 THEN 'spoken_languages' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [video]) > 1 THEN 'video' END,
        CASE WHEN count(DISTINCT [vote_average]) > 1 THEN 'vote_average' END,
        CASE WHEN count(DISTINCT [vote_count]) > 1 THEN 'vote_count' END
    ) AS conflicting_columns
FROM movies_bronze
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
