-- uses: requests
-- 404 lines per URL.
SELECT url, CAST(count(*) AS BIGINT) AS n FROM requests WHERE is_valid AND status = 404 GROUP BY url
