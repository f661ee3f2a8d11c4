-- uses: requests
-- Share of requests per logged day that got a 404.
SELECT day_label, day, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found,
       CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) / count(*) AS rate
FROM requests WHERE is_valid GROUP BY day_label, day
