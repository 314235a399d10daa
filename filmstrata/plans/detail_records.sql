-- uses: latest_details
SELECT * REPLACE (
    coalesce(list_aggr(genres, 'string_agg', '|'), '') AS genres,
    coalesce(list_aggr(production_countries, 'string_agg', '|'), '') AS production_countries,
    coalesce(list_aggr(spoken_languages, 'string_agg', '|'), '') AS spoken_languages
)
FROM latest_details
