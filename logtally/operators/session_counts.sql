-- uses: requests
-- Sessions per host: runs of requests with no gap over 30 minutes, stamps read with their zone.
WITH timed AS (
    SELECT host, epoch(try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z')) AS seconds
    FROM requests WHERE is_valid
), gaps AS (
    SELECT host, seconds, seconds - lag(seconds) OVER (PARTITION BY host ORDER BY seconds) AS gap
    FROM timed WHERE seconds IS NOT NULL
)
SELECT host, CAST(count(*) FILTER (WHERE gap IS NULL OR gap > 1800) AS BIGINT) AS n_sessions,
       CAST(count(*) AS BIGINT) AS n_requests
FROM gaps GROUP BY host
