-- uses: requests
-- Distinct hosts under the three treatments of malformed lines.
SELECT 'token' AS malformed, CAST(count(DISTINCT host) AS BIGINT) AS n_hosts FROM requests
UNION ALL
SELECT 'bucket', CAST(count(DISTINCT host) FILTER (WHERE is_valid)
                      + CASE WHEN bool_or(NOT is_valid) THEN 1 ELSE 0 END AS BIGINT) FROM requests
UNION ALL
SELECT 'drop', CAST(count(DISTINCT host) FILTER (WHERE is_valid) AS BIGINT) FROM requests
