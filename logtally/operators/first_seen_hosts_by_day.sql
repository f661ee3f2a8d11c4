-- uses: requests
-- Hosts counted on their earliest real day.
SELECT day, CAST(count(*) AS BIGINT) AS n_new_hosts
FROM (SELECT host, min(day) AS day FROM requests WHERE is_valid AND day IS NOT NULL GROUP BY host)
GROUP BY day
