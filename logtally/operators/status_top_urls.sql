-- uses: requests
-- The five most requested URLs of every status.
SELECT status, CAST(row_number() OVER (PARTITION BY status ORDER BY n DESC, url DESC) AS BIGINT) AS position,
       url, n
FROM (SELECT status, url, CAST(count(*) AS BIGINT) AS n FROM requests WHERE is_valid GROUP BY status, url)
QUALIFY position <= 5
