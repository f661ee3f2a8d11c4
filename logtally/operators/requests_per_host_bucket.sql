-- uses: requests
-- Lines per host, malformed lines under one placeholder.
SELECT CASE WHEN is_valid THEN host ELSE 'invalid_data' END AS host, CAST(count(*) AS BIGINT) AS n
FROM requests GROUP BY 1
