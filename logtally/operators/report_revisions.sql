-- uses: requests
-- Each day's traffic as known after every delivery that brought lines of it.
WITH landed AS (
    SELECT file_name, CAST(min(delivered_at) AS DATE) AS delivered_on FROM log_files GROUP BY file_name
), used AS (
    SELECT day, delivered_on, host, status, bytes
    FROM requests JOIN landed USING (file_name) WHERE is_valid AND day IS NOT NULL
), revisions AS (
    SELECT DISTINCT day, delivered_on FROM used
)
SELECT r.day, r.delivered_on,
       CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT u.host) AS BIGINT) AS n_hosts,
       CAST(count(*) FILTER (WHERE u.status = 404) AS BIGINT) AS n_not_found,
       CAST(coalesce(sum(u.bytes), 0) AS BIGINT) AS total_bytes,
       r.delivered_on = max(r.delivered_on) OVER (PARTITION BY r.day) AS is_final
FROM revisions r JOIN used u ON u.day = r.day AND u.delivered_on <= r.delivered_on
GROUP BY r.day, r.delivered_on
