-- uses: requests
-- Requests and bytes per status.
SELECT status, CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests WHERE is_valid GROUP BY status
