-- Words of text lines, for DuckDB: cut at single spaces, trailing empty words dropped.
WITH cut AS (
    SELECT file_name, line_no,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(value, ' '), ' ') END AS pieces
    FROM text_lines
)
SELECT file_name, line_no,
       CAST(generate_subscripts(pieces, 1) AS BIGINT) AS position,
       unnest(pieces) AS word
FROM cut
