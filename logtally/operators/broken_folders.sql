-- uses: requests
-- Outermost folders with two failing paths or more and nine 404s or more for each working line.
WITH used AS (
    SELECT split_part(url, '?', 1) AS path, status = 404 AS fails
    FROM requests WHERE is_valid AND status IN (200, 304, 404)
), inside AS (
    SELECT left(path, n) AS folder, path, fails
    FROM used, LATERAL (SELECT unnest(range(1, length(path) + 1)) AS n) WHERE path[n] = '/'
), broken AS (
    SELECT folder, CAST(count(DISTINCT path) FILTER (WHERE fails) AS BIGINT) AS n_paths,
           CAST(count(*) FILTER (WHERE fails) AS BIGINT) AS n_failures,
           CAST(count(*) FILTER (WHERE NOT fails) AS BIGINT) AS n_working
    FROM inside GROUP BY folder
    HAVING count(DISTINCT path) FILTER (WHERE fails) >= 2
       AND count(*) FILTER (WHERE fails) >= 9 * count(*) FILTER (WHERE NOT fails)
)
SELECT * FROM broken b
WHERE NOT EXISTS (SELECT 1 FROM broken o WHERE o.folder <> b.folder AND starts_with(b.folder, o.folder))
