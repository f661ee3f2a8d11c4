-- uses: requests
-- Requests and bytes per logged day.
SELECT day_label, day, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests WHERE is_valid GROUP BY day_label, day
