-- uses: listing_entries, latest_details
SELECT
    release_year,
    CASE adult WHEN true THEN 'True' WHEN false THEN 'False' END AS adult,
    budget,
    '[' || coalesce(list_aggr(
        [if(contains(name, ''''), '"' || name || '"', '''' || name || '''') FOR name IN genres],
        'string_agg', ', '
    ), '') || ']' AS genres,
    details.id,
    nullif(overview, '') AS overview,
    details.popularity,
    '[' || coalesce(list_aggr(
        [if(contains(name, ''''), '"' || name || '"', '''' || name || '''') FOR name IN production_countries],
        'string_agg', ', '
    ), '') || ']' AS production_countries,
    nullif(release_date, '') AS release_date,
    revenue,
    runtime,
    '[' || coalesce(list_aggr(
        [if(contains(name, ''''), '"' || name || '"', '''' || name || '''') FOR name IN spoken_languages],
        'string_agg', ', '
    ), '') || ']' AS spoken_languages,
    nullif(status, '') AS status,
    nullif(title, '') AS title,
    CASE video WHEN true THEN 'True' WHEN false THEN 'False' END AS video,
    vote_average,
    vote_count
FROM listing_entries JOIN latest_details AS details ON listing_entries.id = details.movie_id
