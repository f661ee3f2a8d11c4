-- uses: requests
-- Where sessions begin and end: runs of a host's requests with no gap over 30 minutes.
WITH placed AS (
    SELECT url, moment - lag(moment) OVER per_host AS before, lead(moment) OVER per_host - moment AS after
    FROM requests WHERE moment IS NOT NULL
    WINDOW per_host AS (PARTITION BY host ORDER BY moment, file_name, line_no)
), marked AS (
    SELECT url, before IS NULL OR before > INTERVAL 30 MINUTE AS enters, after IS NULL OR after > INTERVAL 30 MINUTE AS leaves
    FROM placed
)
SELECT url, CAST(count(*) FILTER (WHERE enters) AS BIGINT) AS n_entries,
       CAST(count(*) FILTER (WHERE leaves) AS BIGINT) AS n_exits
FROM marked WHERE enters OR leaves GROUP BY url
