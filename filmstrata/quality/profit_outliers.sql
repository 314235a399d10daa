-- uses: films
WITH known AS (
    SELECT id, year, budget, revenue, profit_percentage, round(profit_percentage * 100)::HUGEINT AS hundredths
    FROM films
    WHERE budget > 0 AND revenue > 0
), quartiles AS (
    SELECT year, list(hundredths ORDER BY hundredths) AS sorted,
        sorted[(count(*) + 3) // 4] AS low, sorted[(3 * count(*) + 3) // 4] AS high
    FROM known
    GROUP BY year
)
SELECT id, year, budget, revenue, profit_percentage, low::DOUBLE / 100 AS q1, high::DOUBLE / 100 AS q3,
    if(hundredths > high, 'high', 'low') AS side
FROM known JOIN quartiles USING (year)
WHERE hundredths NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
