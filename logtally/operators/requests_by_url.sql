-- uses: requests
-- Requests, 404s and bytes per URL.
SELECT url, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests WHERE is_valid GROUP BY url
