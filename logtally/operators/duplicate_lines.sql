-- Line texts held by two or more rows.
SELECT value, CAST(count(*) AS BIGINT) AS n FROM log_lines GROUP BY value HAVING count(*) >= 2
