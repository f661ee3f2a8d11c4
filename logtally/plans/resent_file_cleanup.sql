-- Files whose every numbered line another, fuller file holds, and the fullest kept file that does.
WITH sizes AS (
    SELECT file_name, count(*) AS n_lines FROM log_lines GROUP BY file_name
), shared AS (
    SELECT a.file_name AS a, b.file_name AS b, count(*) AS n
    FROM log_lines a JOIN log_lines b ON a.line_no = b.line_no AND a.value = b.value AND a.file_name <> b.file_name
    GROUP BY ALL
), repeats AS (
    SELECT a, b, y.n_lines AS size FROM shared JOIN sizes x ON a = x.file_name JOIN sizes y ON b = y.file_name
    WHERE n = x.n_lines AND (y.n_lines > x.n_lines OR (y.n_lines = x.n_lines AND b < a))
), kept AS (
    SELECT a, b, row_number() OVER (PARTITION BY a ORDER BY size DESC, b) AS place
    FROM repeats WHERE b NOT IN (SELECT a FROM repeats)
)
SELECT file_name, CAST(n_lines AS BIGINT) AS n_lines, b AS repeats_file
FROM sizes LEFT JOIN kept ON a = file_name AND place = 1
