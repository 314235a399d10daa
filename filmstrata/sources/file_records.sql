-- The cells of every record of every file; record 0 is the header. Split at its quotes, a text
-- alternates between outside and inside, and only commas and line breaks outside separate anything.
WITH marked AS (
    SELECT file_path, list_aggr(list_transform(string_split(csv_text, '"'), lambda piece, place:
        if(place & 1 = 1, replace(replace(piece, ',', chr(31)), chr(10), chr(30)), piece)
    ), 'string_agg', '"') AS text
    FROM year_files
), lines AS (
    SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_path, string_split(text, chr(30)) AS parts FROM marked)
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no,
    [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN string_split(line, chr(31))
    ] AS cells
FROM lines
WHERE regexp_matches(line, '[^ \t]')
