-- Each film's different countries; a null list has none.
-- uses: films
SELECT DISTINCT * FROM (SELECT id, unnest(production_countries) AS country FROM films) WHERE country <> ''
