-- uses: requests
-- Requests, 404s and bytes per logged hour of day (the digits between the stamp's first two colons).
WITH hours AS (
    SELECT *, CASE WHEN len(string_split(stamp, ':')) >= 3
                     AND regexp_full_match(string_split(stamp, ':')[2], '[0-9]{2}')
                     AND TRY_CAST(string_split(stamp, ':')[2] AS INTEGER) <= 23
                   THEN TRY_CAST(string_split(stamp, ':')[2] AS INTEGER) END AS hour
    FROM requests WHERE is_valid
)
SELECT hour, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM hours GROUP BY hour
