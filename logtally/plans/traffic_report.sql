-- uses: requests
-- The five traffic answers as one long table.
WITH nf AS (SELECT url, day_label FROM requests WHERE is_valid AND status = 404),
by_url AS (SELECT url, CAST(count(*) AS BIGINT) AS n FROM nf GROUP BY url),
by_day AS (SELECT day_label, CAST(count(*) AS BIGINT) AS n FROM nf GROUP BY day_label)
SELECT 1 AS question, 'distinct_hosts' AS metric, CAST(1 AS BIGINT) AS position, '' AS item,
       CAST(count(DISTINCT host) AS BIGINT) AS value FROM requests
UNION ALL
SELECT 2, 'not_found_total', 1, '', CAST(count(*) AS BIGINT) FROM nf
UNION ALL
SELECT 3, 'top_not_found_urls', position, url, n FROM (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, url DESC) AS BIGINT) AS position, url, n FROM by_url
    QUALIFY position <= 5)
UNION ALL
SELECT 4, 'not_found_by_day', CAST(row_number() OVER (ORDER BY day_label) AS BIGINT), day_label, n FROM by_day
UNION ALL
SELECT 5, 'total_bytes', 1, '', CAST(coalesce(sum(bytes), 0) AS BIGINT) FROM requests WHERE is_valid
