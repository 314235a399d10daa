-- uses: listed_films, detail_answers
WITH listings AS (
    SELECT DISTINCT request_id AS listing_request_id, id, epoch_us(fetched_at) AS listed_at
    FROM listed_films
    WHERE id IS NOT NULL
), details AS (
    SELECT request_id, movie_id, epoch_us(fetched_at) AS answered_at FROM detail_answers WHERE answer IS NOT NULL
)
SELECT listing_request_id, id AS movie_id, request_id AS detail_request_id, (answered_at - listed_at) // 1000 AS wait_ms
FROM listings LEFT JOIN details ON details.movie_id = id AND answered_at BETWEEN listed_at AND listed_at + 3600000000
QUALIFY row_number() OVER (PARTITION BY listing_request_id, id ORDER BY answered_at, request_id) = 1
