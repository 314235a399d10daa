-- uses: detail_answers
SELECT movie_id, request_id, make_timestamp(epoch_us(responses.fetched_at)) AS fetched_at,
    answer ->> 'title' AS title, answer ->> 'status' AS status, answer ->> 'release_date' AS release_date,
    (answer ->> 'budget')::BIGINT AS budget, (answer ->> 'revenue')::BIGINT AS revenue,
    (answer ->> 'vote_count')::BIGINT AS vote_count
FROM detail_answers AS responses
WHERE answer IS NOT NULL OR http_status = 404
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY responses.fetched_at DESC, request_id DESC) = 1
    AND answer IS NOT NULL
