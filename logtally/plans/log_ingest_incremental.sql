-- uses: requests
-- The request table after loading every file that has a delivery notice.
SELECT file_name, line_no, is_valid, host, day_label, day, url, status, bytes FROM requests
WHERE file_name IN (SELECT file_name FROM log_files)
