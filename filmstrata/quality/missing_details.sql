-- uses: listing_entries, detail_answers
SELECT movie_id, times_listed, count(request_id) AS attempts,
    first(http_status ORDER BY fetched_at DESC, request_id DESC) AS last_status
FROM (SELECT id AS movie_id, count(*) AS times_listed FROM listing_entries WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN detail_answers USING (movie_id)
GROUP BY movie_id, times_listed
HAVING count(answer) = 0
