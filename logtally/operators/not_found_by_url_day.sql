-- uses: requests
-- 404 lines per URL and logged day.
SELECT url, day_label, day, CAST(count(*) AS BIGINT) AS n FROM requests
WHERE is_valid AND status = 404 GROUP BY url, day_label, day
