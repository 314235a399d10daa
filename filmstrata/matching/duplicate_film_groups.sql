-- uses: films
WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other
    FROM films AS a JOIN films AS b USING (release_date, title)
    WHERE title NOT IN ('', 'nan')
    UNION
    SELECT a.id, b.id
    FROM films AS a JOIN films AS b USING (release_date, overview)
    WHERE length(overview) >= 40
), reachable AS (
    SELECT id, id AS other FROM films
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
