-- uses: genre_entries
WITH top AS (
    SELECT genre, count(*) AS count FROM genre_entries GROUP BY genre ORDER BY count DESC, genre LIMIT 5
)
SELECT row_number() OVER (ORDER BY count DESC, genre)::INTEGER AS place, genre, count,
    ((20000 * count + sum(count) OVER ()) // (2 * sum(count) OVER ()))::DOUBLE / 100 AS share_pct
FROM top
