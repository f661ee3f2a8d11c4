-- uses: requests
-- Requests and distinct hosts per logged day.
SELECT day_label, day, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT host) AS BIGINT) AS n_hosts
FROM requests WHERE is_valid GROUP BY day_label, day
