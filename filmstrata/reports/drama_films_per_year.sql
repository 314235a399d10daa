-- uses: genre_entries
SELECT year, count(*) AS count FROM genre_entries WHERE genre = 'Drama' GROUP BY year
