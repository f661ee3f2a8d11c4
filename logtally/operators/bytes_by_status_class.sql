-- uses: requests
-- Requests and bytes per status class: the status's hundreds digit followed by 'xx'.
SELECT CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests WHERE is_valid GROUP BY 1
