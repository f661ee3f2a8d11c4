-- uses: requests
-- Pages that fail now, each with the live page of the same name that is spelled most alike.
WITH used AS (
    SELECT split_part(url, '?', 1) AS page, moment, status = 404 AS fails
    FROM requests WHERE moment IS NOT NULL AND status IN (200, 304, 404)
), last AS (
    SELECT page, max(moment) FILTER (WHERE NOT fails) AS worked, max(moment) FILTER (WHERE fails) AS failed,
           count(*) FILTER (WHERE NOT fails) AS n_working,
           translate(page, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_replace(regexp_extract(folded, '(?s)([^/]*)$', 1), '(?s)\.[^.]*$', '') AS name
    FROM used GROUP BY page
), dead AS (
    SELECT * FROM last WHERE failed > worked OR worked IS NULL
), ranked AS (
    SELECT d.page, l.page AS suggested_page,
           row_number() OVER (PARTITION BY d.page ORDER BY levenshtein(d.folded, l.folded), l.n_working DESC, l.page) AS place
    FROM dead d JOIN last l USING (name)
    WHERE name <> '' AND l.worked IS NOT NULL AND (l.failed IS NULL OR l.failed <= l.worked)
)
SELECT d.page, CAST(count(*) AS BIGINT) AS n_failures, any_value(r.suggested_page) AS suggested_page
FROM dead d
JOIN used u ON u.page = d.page AND u.fails AND (d.worked IS NULL OR u.moment > d.worked)
LEFT JOIN ranked r ON r.page = d.page AND r.place = 1
GROUP BY d.page
