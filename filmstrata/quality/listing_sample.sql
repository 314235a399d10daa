-- uses: listing_answers, listed_films
SELECT release_year, crawl_id, request_id, fetched_at, id, popularity
FROM (
    SELECT release_year, crawl_id, request_id, fetched_at FROM listing_answers WHERE page = 1 AND answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release_year ORDER BY fetched_at DESC, request_id DESC) = 1
) LEFT JOIN (SELECT DISTINCT request_id, id, popularity FROM listed_films WHERE slot = 1) USING (request_id)
