-- uses: genre_entries
WITH counts AS (
    SELECT genre, example_count::BIGINT AS example_count, count(id) AS actual_count
    FROM (VALUES ('Action', 100), ('Comedy', 80), ('Drama', 60), ('Horror', 40), ('Sci-Fi', 20))
        AS examples (genre, example_count)
    LEFT JOIN genre_entries USING (genre)
    GROUP BY ALL
)
SELECT genre,
    example_count, ((20000 * example_count + examples) // (2 * examples))::DOUBLE / 100 AS example_share_pct,
    actual_count, ((20000 * actual_count + actuals) // (2 * actuals))::DOUBLE / 100 AS actual_share_pct
FROM (SELECT *, sum(example_count) OVER () AS examples, nullif(sum(actual_count) OVER (), 0) AS actuals FROM counts)
