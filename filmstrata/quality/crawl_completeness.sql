-- uses: chosen_pages, listing_entries
WITH crawls AS (
    SELECT crawl_id, release_year, list(page) AS requested
    FROM listing_pages
    WHERE release_year BETWEEN 1970 AND 2024
    GROUP BY ALL
), walks AS (
    SELECT crawl_id, count(*) FILTER (walked) AS steps, count(*) FILTER (NOT walked) AS unused,
        max(total_pages) FILTER (page = 1) AS pages_announced,
        bool_or(walked AND page >= coalesce(total_pages, 0)) AS complete
    FROM chosen_pages
    GROUP BY crawl_id
), listed AS (
    SELECT crawl_id, count(*) AS elements, count(DISTINCT id) AS ids FROM listing_entries GROUP BY crawl_id
)
SELECT crawl_id, release_year, coalesce(steps, 0) AS pages_walked, pages_announced,
    coalesce(unused, 0) AS pages_unused, coalesce(elements, 0) AS entries, coalesce(ids, 0) AS distinct_ids,
    CASE
        WHEN complete THEN 'complete'
        WHEN list_contains(requested, pages_walked + 1) THEN 'failed_page'
        ELSE 'missing_page'
    END AS ending
FROM crawls LEFT JOIN walks USING (crawl_id) LEFT JOIN listed USING (crawl_id)
