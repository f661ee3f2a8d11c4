-- uses: requests
-- The request table written by the ingest job, read back.
SELECT file_name, line_no, is_valid, host, day_label, day, url, status, bytes FROM requests
