-- uses: requests
-- The ten URLs that served most bytes.
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, url DESC) AS BIGINT) AS position, url, total_bytes
FROM (SELECT url, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM requests
      WHERE is_valid GROUP BY url)
QUALIFY position <= 10
