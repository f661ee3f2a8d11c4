-- uses: requests
-- 404 lines per logged day, numbered in day-text order.
SELECT CAST(row_number() OVER (ORDER BY day_label) AS BIGINT) AS position, day_label, day, n
FROM (SELECT day_label, day, CAST(count(*) AS BIGINT) AS n FROM requests
      WHERE is_valid AND status = 404 GROUP BY day_label, day)
