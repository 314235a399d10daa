-- One row per film and measure whose value is known.
-- uses: films
SELECT *
FROM (
    UNPIVOT (
        SELECT id, COLUMNS(['average_vote', 'budget', 'popularity', 'revenue', 'runtime', 'total_votes'])::DOUBLE
        FROM films
    )
    ON COLUMNS(* EXCLUDE (id)) INTO NAME measure VALUE value
)
WHERE value > 0 AND isfinite(value)
