-- uses: requests
-- Requests and bytes per host of well-formed lines.
SELECT host, CAST(count(*) AS BIGINT) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests WHERE is_valid GROUP BY host
