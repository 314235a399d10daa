-- uses: films
WITH spoken AS (
    SELECT DISTINCT *
    FROM (SELECT id, year // 10 * 10 AS decade, unnest(spoken_languages) AS spoken_language FROM films)
    WHERE spoken_language <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS languages, count(DISTINCT id) OVER (PARTITION BY decade) AS total
    FROM spoken
)
SELECT decade, spoken_language, count(*) AS films, count(*) FILTER (languages = 1) AS only_language_films,
    100 * count(*) / max(total) AS share_pct
FROM counted
GROUP BY decade, spoken_language
