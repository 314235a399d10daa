-- Each detail request once; `answer` is its JSON object if the response is usable.
SELECT DISTINCT * EXCLUDE (body),
    CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS answer
FROM detail_responses
