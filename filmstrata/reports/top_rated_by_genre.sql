-- uses: films
WITH rated AS (
    SELECT id, title, genres, average_vote, total_votes,
        (total_votes * average_vote + 100 * round(avg(average_vote) OVER (), 2)) / (total_votes::DOUBLE + 100)
            AS weighted_vote
    FROM films
    WHERE total_votes > 0 AND average_vote BETWEEN 0 AND 10
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY weighted_vote DESC, id)::INTEGER AS place,
    id, title, average_vote, total_votes, weighted_vote
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM rated)
WHERE genre <> ''
QUALIFY place <= 10
