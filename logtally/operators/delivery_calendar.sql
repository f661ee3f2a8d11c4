-- Files and lines for every server and date, also where nothing was delivered.
WITH files AS (
    SELECT file_name, min(delivered_at) AS first_at, max((delivered_at, server))[2] AS server,
           max((delivered_at, log_date))[2] AS log_date
    FROM log_files GROUP BY file_name
), sizes AS (
    SELECT file_name, count(*) AS n FROM log_lines GROUP BY file_name
), calendar AS (
    SELECT server, CAST(d AS DATE) AS log_date
    FROM (SELECT DISTINCT server FROM files),
         (SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS d FROM files)
)
SELECT server, log_date, CAST(count(file_name) AS BIGINT) AS n_files,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines, max(first_at) AS complete_at
FROM calendar LEFT JOIN files USING (server, log_date) LEFT JOIN sizes USING (file_name)
GROUP BY server, log_date
