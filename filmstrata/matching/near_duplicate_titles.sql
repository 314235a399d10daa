-- Compares every two films of a day. The built-in edit distance counts bytes, so edits are tried directly.
-- uses: films
WITH titled AS (
    SELECT id, release_date, title,
        [title[:place - 1] || title[place + 1:] FOR place IN generate_series(1, length(title))] AS shortened
    FROM films
    WHERE title NOT IN ('', 'nan')
)
SELECT a.id, b.id AS match_id, (a.title <> b.title)::INTEGER AS distance, a.title, b.title AS match_title
FROM titled AS a JOIN titled AS b ON a.release_date = b.release_date AND b.id < a.id
WHERE list_contains(a.shortened, b.title) OR list_contains(b.shortened, a.title)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
QUALIFY b.id = min(b.id) OVER (PARTITION BY a.id)
