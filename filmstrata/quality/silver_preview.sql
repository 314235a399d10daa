-- uses: films
SELECT id, title, release_date, month_name, year FROM films ORDER BY id LIMIT 5
