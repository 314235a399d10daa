-- uses: listing_entries, latest_details
WITH details AS (
    SELECT movie_id,
        CASE
            WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
            THEN year(try_cast(release_date AS DATE))
        END AS own_year
    FROM latest_details
)
SELECT release_year, count(*) AS entries, count(movie_id) AS records, count(DISTINCT id) AS listed_films,
    count(DISTINCT movie_id) AS extracted_films,
    count(DISTINCT movie_id) FILTER (own_year <> release_year) AS films_of_other_years
FROM listing_entries LEFT JOIN details ON movie_id = id
GROUP BY release_year
