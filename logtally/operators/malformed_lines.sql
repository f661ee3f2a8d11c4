-- uses: requests
-- Malformed lines per first token.
SELECT host, CAST(count(*) AS BIGINT) AS n FROM requests WHERE NOT is_valid GROUP BY host
