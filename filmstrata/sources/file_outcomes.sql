-- Each file's header, and whether it is loaded.
-- uses: file_records
SELECT year_files.file_path, landed_at, cells AS header,
    CASE
        WHEN NOT string_split(year_files.file_path, '/')[-1] GLOB 'movies_data_*.csv' THEN 'ignored'
        WHEN regexp_full_match(csv_text, '\s*') THEN 'empty'
        WHEN list_position(cells, 'adult') IS NULL THEN 'no_adult_column'
        WHEN len(string_split(csv_text, '"')) & 1 = 0 THEN 'open_quote'
        ELSE 'loaded'
    END AS outcome
FROM year_files LEFT JOIN file_records ON file_records.file_path = year_files.file_path AND record_no = 0
