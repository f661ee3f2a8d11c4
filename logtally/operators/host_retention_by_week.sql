-- uses: requests
-- Hosts by the week they first appeared in and the weeks they came back in.
WITH seen AS (
    SELECT DISTINCT host, CAST(date_trunc('week', day) AS DATE) AS week FROM requests WHERE day IS NOT NULL
), cohorts AS (
    SELECT host, week, min(week) OVER (PARTITION BY host) AS first_week FROM seen
)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, CAST(count(*) AS BIGINT) AS n_hosts
FROM cohorts GROUP BY ALL
