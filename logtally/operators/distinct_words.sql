-- uses: tokens
-- All words and distinct words.
SELECT CAST(count(*) AS BIGINT) AS n_tokens, CAST(count(DISTINCT word) AS BIGINT) AS n_words FROM tokens
