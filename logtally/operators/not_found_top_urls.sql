-- uses: requests
-- The five URLs with most 404 lines.
SELECT CAST(row_number() OVER (ORDER BY n DESC, url DESC) AS BIGINT) AS position, url, n
FROM (SELECT url, CAST(count(*) AS BIGINT) AS n FROM requests
      WHERE is_valid AND status = 404 GROUP BY url)
QUALIFY position <= 5
