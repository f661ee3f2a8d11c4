-- uses: requests
-- The typed request table.
SELECT file_name, line_no, is_valid, host, day_label, day, url, status, bytes FROM requests
