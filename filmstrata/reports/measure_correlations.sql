-- uses: film_measures
WITH names AS (
    SELECT unnest(['average_vote', 'budget', 'popularity', 'revenue', 'runtime', 'total_votes']) AS measure
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM film_measures AS a JOIN film_measures AS b USING (id)
)
SELECT measure_a, measure_b, count(x) AS films,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM names AS a (measure_a)
JOIN names AS b (measure_b) ON measure_a < measure_b
LEFT JOIN paired USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
