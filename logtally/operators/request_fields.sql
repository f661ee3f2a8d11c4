-- Log lines with their request fields, for DuckDB (RE2 regular expressions).
-- White space is space, tab, CR, LF, VT and FF.
WITH matched AS (
    SELECT file_name, line_no, value,
           regexp_matches(value, '(?s)^[^ \t\r\n\v\f]+ [^ \t\r\n\v\f]+ [^ \t\r\n\v\f]+ \[[^\]]*\] ".*" [0-9]{3} [^ \t\r\n\v\f]+[ \t\r\n\v\f]*$') AS is_valid,
           regexp_extract(value, '^([^ \t\r\n\v\f]*)', 1) AS host,
           regexp_extract(value, '(?s)^[^ \t\r\n\v\f]+ [^ \t\r\n\v\f]+ [^ \t\r\n\v\f]+ \[([^\]]*)\] "(.*)" ([0-9]{3}) ([^ \t\r\n\v\f]+)[ \t\r\n\v\f]*$',
                          ['stamp', 'request', 'status', 'bytes']) AS g
    FROM log_lines
)
SELECT file_name, line_no, value, is_valid, host,
       CASE WHEN is_valid THEN g.stamp END AS stamp,
       CASE WHEN is_valid THEN g.request END AS request,
       CASE WHEN is_valid THEN split_part(g.stamp, ':', 1) END AS day_label,
       CASE WHEN is_valid THEN CAST(try_strptime(split_part(g.stamp, ':', 1), '%d/%b/%Y') AS DATE) END AS day,
       CASE WHEN is_valid THEN trim(regexp_replace(regexp_replace(g.request, '^[A-Z]+[ \t\r\n\v\f]+', ''),
                                                   '[ \t\r\n\v\f]+HTTP/[0-9](\.[0-9])?$', ''), ' ') END AS url,
       CASE WHEN is_valid THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN is_valid AND regexp_full_match(g.bytes, '[+-]?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
       -- The moment in UTC, for full stamps of real days with a zone of at most 14 hours.
       CASE WHEN is_valid AND regexp_full_match(g.stamp, '[^:]*:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-]((0[0-9]|1[0-3])[0-5][0-9]|1400)')
            THEN try_strptime(split_part(g.stamp, ':', 1), '%d/%b/%Y') + CAST(left(right(g.stamp, 14), 8) AS INTERVAL)
                 - CAST(right(g.stamp, 5)[1] || '1' AS INTEGER) * CAST(right(g.stamp, 4)[1:2] || ':' || right(g.stamp, 2) || ':00' AS INTERVAL) END AS moment
FROM matched
