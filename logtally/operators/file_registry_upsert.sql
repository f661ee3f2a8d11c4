-- One current row per landed file from its delivery notices.
WITH latest AS (
    SELECT *, max(delivered_at) OVER (PARTITION BY file_name) AS last_at FROM log_files
)
SELECT file_name,
       max(server) FILTER (WHERE delivered_at = last_at) AS server,
       max(log_date) FILTER (WHERE delivered_at = last_at) AS log_date,
       max(compression) FILTER (WHERE delivered_at = last_at) AS compression,
       max(line_ending) FILTER (WHERE delivered_at = last_at) AS line_ending,
       min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at,
       CAST(count(*) AS BIGINT) AS n_notices
FROM latest GROUP BY file_name
