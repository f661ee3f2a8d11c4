-- uses: requests
-- Exact byte total over well-formed lines.
SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM requests WHERE is_valid
