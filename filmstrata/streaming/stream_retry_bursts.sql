-- uses: detail_answers
WITH failed AS (
    SELECT movie_id, http_status, make_timestamp(epoch_us(fetched_at)) AS failed_at
    FROM detail_answers
    WHERE answer IS NULL
), starts AS (
    SELECT movie_id, failed_at AS first_at
    FROM failed
    QUALIFY coalesce(failed_at > lag(failed_at) OVER (PARTITION BY movie_id ORDER BY failed_at) + to_minutes(5), true)
)
SELECT failed.movie_id, first_at, max(failed_at) AS last_at, count(*) AS failures,
    count(*) FILTER (http_status = 429) AS throttled
FROM failed ASOF JOIN starts ON failed.movie_id = starts.movie_id AND failed_at >= first_at
GROUP BY ALL
HAVING failures >= 2
