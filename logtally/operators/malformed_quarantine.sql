-- uses: requests
-- Malformed lines with their origin, text unchanged.
SELECT file_name, line_no, value FROM requests WHERE NOT is_valid
