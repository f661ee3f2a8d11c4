-- uses: requests
-- Lines, malformed lines, 404s and bytes per landed file.
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS n_malformed,
       CAST(count(*) FILTER (WHERE is_valid AND status = 404) AS BIGINT) AS n_not_found,
       CAST(coalesce(sum(bytes) FILTER (WHERE is_valid), 0) AS BIGINT) AS total_bytes
FROM requests GROUP BY file_name
