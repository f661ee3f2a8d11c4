-- uses: requests
-- Lines per first token.
SELECT host, CAST(count(*) AS BIGINT) AS n FROM requests GROUP BY host
