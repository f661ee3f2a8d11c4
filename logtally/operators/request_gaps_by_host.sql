-- uses: requests
-- Quantiles of the seconds between each host's lines.
WITH gaps AS (
    SELECT host, epoch(moment) - lag(epoch(moment)) OVER (PARTITION BY host ORDER BY moment) AS gap
    FROM requests WHERE moment IS NOT NULL
)
SELECT host, CAST(count(gap) AS BIGINT) AS n_gaps,
       CAST(quantile_disc(gap, 0.1) AS DOUBLE) AS gap_p10,
       CAST(quantile_disc(gap, 0.5) AS DOUBLE) AS gap_p50,
       CAST(quantile_disc(gap, 0.9) AS DOUBLE) AS gap_p90
FROM gaps GROUP BY host HAVING count(gap) > 0
