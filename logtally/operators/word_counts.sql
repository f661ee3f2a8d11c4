-- uses: tokens
-- Occurrences of every word.
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word
