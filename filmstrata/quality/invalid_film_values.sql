-- uses: films
SELECT id, 'negative_budget' AS rule, budget::DOUBLE AS value FROM films WHERE budget < 0
UNION ALL SELECT id, 'negative_revenue', revenue FROM films WHERE revenue < 0
UNION ALL SELECT id, 'negative_runtime', runtime FROM films WHERE runtime < 0
UNION ALL SELECT id, 'negative_total_votes', total_votes FROM films WHERE total_votes < 0
UNION ALL SELECT id, 'bad_popularity', if(isnan(popularity), NULL, popularity) FROM films
    WHERE popularity < 0 OR isnan(popularity)
UNION ALL SELECT id, 'bad_average_vote', if(isnan(average_vote), NULL, average_vote) FROM films
    WHERE average_vote < 0 OR average_vote > 10 OR isnan(average_vote)
UNION ALL SELECT id, 'vote_without_voters', average_vote FROM films
    WHERE total_votes = 0 AND average_vote > 0 AND NOT isnan(average_vote)
UNION ALL SELECT id, 'year_out_of_range', year FROM films WHERE year NOT BETWEEN 1970 AND 2024
