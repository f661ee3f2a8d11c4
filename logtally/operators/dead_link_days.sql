-- uses: requests
-- First and last failing day of every URL that drew a 404.
SELECT url, CAST(count(*) AS BIGINT) AS n, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS BIGINT) AS n_days
FROM requests WHERE is_valid AND status = 404 GROUP BY url
