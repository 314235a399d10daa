-- uses: films
SELECT row_number() OVER (ORDER BY count(*) DESC, month_name)::INTEGER AS place, month_name, count(*) AS count
FROM films
GROUP BY month_name
