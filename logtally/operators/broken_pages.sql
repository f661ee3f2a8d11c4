-- uses: requests
-- URLs that worked once and have only failed since.
WITH used AS (
    SELECT url, moment, status FROM requests WHERE moment IS NOT NULL AND status IN (200, 304, 404)
), worked AS (
    SELECT url, max(moment) AS last_worked_at FROM used WHERE status <> 404 GROUP BY url
)
SELECT url, last_worked_at, min(moment) AS broken_at, CAST(count(*) AS BIGINT) AS n_failures
FROM used JOIN worked USING (url)
WHERE status = 404 AND moment > last_worked_at
GROUP BY url, last_worked_at
