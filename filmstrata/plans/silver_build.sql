-- uses: films
SELECT * REPLACE (
    list_aggr(genres, 'string_agg', '|') AS genres,
    list_aggr(production_countries, 'string_agg', '|') AS production_countries,
    list_aggr(spoken_languages, 'string_agg', '|') AS spoken_languages
)
FROM films
