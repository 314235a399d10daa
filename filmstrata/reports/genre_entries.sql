-- Every non-empty entry of a genre list, repeats included.
-- uses: films
SELECT * FROM (SELECT id, year, unnest(genres) AS genre FROM films) WHERE genre <> ''
