-- Lines that do not contain the marker.
SELECT file_name, line_no, value FROM log_lines WHERE NOT contains(value, 'relay-07.ne')
