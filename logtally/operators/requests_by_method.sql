-- uses: requests
-- Requests and 404s per leading upper-case method word ('' when there is none).
SELECT regexp_extract(request, '^([A-Z]+)[ \t\r\n\v\f]', 1) AS method, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found
FROM requests WHERE is_valid GROUP BY 1
