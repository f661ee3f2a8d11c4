-- uses: tokens
-- The saved word counts read back as (word,n) lines.
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM tokens GROUP BY word
