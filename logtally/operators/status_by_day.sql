-- uses: requests
-- Requests per logged day and status.
SELECT day_label, day, status, CAST(count(*) AS BIGINT) AS n FROM requests
WHERE is_valid GROUP BY day_label, day, status
