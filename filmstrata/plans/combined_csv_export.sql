SELECT * REPLACE (
    nullif(adult, '') AS adult,
    nullif(genres, '') AS genres,
    nullif(overview, '') AS overview,
    nullif(production_countries, '') AS production_countries,
    nullif(release_date, '') AS release_date,
    nullif(spoken_languages, '') AS spoken_languages,
    nullif(status, '') AS status,
    nullif(title, '') AS title,
    nullif(video, '') AS video,
    if(isnan(popularity), NULL, popularity)::DOUBLE AS popularity,
    if(isnan(vote_average), NULL, vote_average)::DOUBLE AS vote_average
)
FROM movies_bronze
