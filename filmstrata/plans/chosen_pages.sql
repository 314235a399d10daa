-- The latest usable response for each page, and whether its crawl's walk gets there.
-- uses: listing_answers
WITH RECURSIVE chosen AS (
    SELECT crawl_id, release_year, page, request_id, (answer ->> 'total_pages')::INTEGER AS total_pages
    FROM listing_answers
    WHERE answer IS NOT NULL AND release_year BETWEEN 1970 AND 2024
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, request_id DESC) = 1
), walk AS (
    SELECT * FROM chosen WHERE page = 1
    UNION ALL
    SELECT chosen.*
    FROM walk JOIN chosen ON chosen.crawl_id = walk.crawl_id AND chosen.page = walk.page + 1
    WHERE walk.page < walk.total_pages
)
SELECT *, request_id IN (SELECT request_id FROM walk) AS walked FROM chosen
