-- uses: films
SELECT
    min(runtime) AS min_runtime, max(runtime) AS max_runtime,
    min(budget) AS min_budget, max(budget) AS max_budget,
    min(revenue) AS min_revenue, max(revenue) AS max_revenue,
    min(total_votes) AS min_total_votes, max(total_votes) AS max_total_votes,
    min(average_vote) AS min_average_vote, max(average_vote) AS max_average_vote,
    min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM films
