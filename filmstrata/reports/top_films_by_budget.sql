-- uses: films
SELECT row_number() OVER (ORDER BY budget DESC NULLS LAST, id)::INTEGER AS place,
    title, budget, revenue, profit_percentage
FROM films
QUALIFY place <= 10
