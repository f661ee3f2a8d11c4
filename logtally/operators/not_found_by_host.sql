-- uses: requests
-- 404 lines per host.
SELECT host, CAST(count(*) AS BIGINT) AS n FROM requests WHERE is_valid AND status = 404 GROUP BY host
