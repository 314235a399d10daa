-- The winning bronze row of every id within each load. Nulls sort last, so they lose.
SELECT * FROM movies_bronze
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, sample_date
    ORDER BY adult DESC, budget DESC, genres DESC, overview DESC, popularity DESC, production_countries DESC,
        release_date DESC, revenue DESC, runtime DESC, spoken_languages DESC, status DESC, title DESC,
        video DESC, vote_average DESC, vote_count DESC
) = 1
