-- uses: chosen_pages, listed_films
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page, slot)::INTEGER AS entry_no,
    release_year, page, id, popularity
FROM chosen_pages JOIN listed_films USING (request_id)
WHERE walked
