-- uses: requests
-- Number of 404 lines.
SELECT CAST(count(*) AS BIGINT) AS n FROM requests WHERE is_valid AND status = 404
