-- uses: requests
-- Logged day labels that are not real dates.
SELECT day_label, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found
FROM requests WHERE is_valid AND day IS NULL GROUP BY day_label
