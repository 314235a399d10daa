-- bronze: bronze_with_arrivals
-- uses: latest_rows_per_load
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY sample_date)
        - row_number() OVER (PARTITION BY id, title, status, release_date, budget, revenue ORDER BY sample_date) AS run
    FROM latest_rows_per_load
), versions AS (
    SELECT id, run, title, status, release_date, budget, revenue, min(sample_date)::DATE AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, valid_from, lead(valid_from) OVER in_order AS valid_to,
    title, status, release_date, budget, revenue
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
