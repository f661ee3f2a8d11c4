-- uses: requests
-- URL and day of every 404 line.
SELECT url, day_label, day FROM requests WHERE is_valid AND status = 404
