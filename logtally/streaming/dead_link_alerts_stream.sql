-- uses: requests
-- URLs with five 404s or more within a UTC hour.
SELECT url, date_trunc('hour', moment) AS hour_start, CAST(count(*) AS BIGINT) AS n
FROM requests WHERE moment IS NOT NULL AND status = 404
GROUP BY ALL HAVING count(*) >= 5
