-- Occurrences of every word over all lines of all documents.
WITH lines AS (
    SELECT unnest(string_split(text, chr(10))) AS value FROM documents
), cut AS (
    SELECT CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(value, ' '), ' ') END AS pieces
    FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(pieces) AS word FROM cut) GROUP BY word
