-- uses: listed_films
WITH weekly AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start, id,
        max(popularity) AS popularity
    FROM listed_films
    GROUP BY ALL
), gains AS (
    SELECT this.*, previous.popularity AS previous_popularity, round(this.popularity - previous.popularity, 3) AS gain
    FROM weekly AS this JOIN weekly AS previous ON previous.id = this.id AND previous.week_start = this.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, id)::INTEGER AS place,
    id, popularity, previous_popularity, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
