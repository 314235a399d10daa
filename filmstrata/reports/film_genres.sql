-- Each film's different genres.
-- uses: genre_entries
SELECT DISTINCT * FROM genre_entries
