-- The elements of all usable listing responses.
-- uses: listing_answers
SELECT request_id, fetched_at, generate_subscripts(results, 1) AS slot, unnest(results, recursive := true)
FROM (
    SELECT *, from_json(answer -> 'results', '[{"id": "BIGINT", "popularity": "DOUBLE"}]') AS results
    FROM listing_answers
)
