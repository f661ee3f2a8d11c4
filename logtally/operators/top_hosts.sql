-- uses: requests
-- The ten hosts with most well-formed requests.
SELECT CAST(row_number() OVER (ORDER BY n DESC, host DESC) AS BIGINT) AS position, host, n
FROM (SELECT host, CAST(count(*) AS BIGINT) AS n FROM requests WHERE is_valid GROUP BY host)
QUALIFY position <= 10
