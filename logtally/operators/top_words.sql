-- uses: tokens
-- The ten most frequent non-empty words.
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS BIGINT) AS position, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens WHERE word <> '' GROUP BY word)
QUALIFY position <= 10
