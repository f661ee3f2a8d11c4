-- Every line of the landed files: the stored value without a final CR.
SELECT regexp_replace(value, '\r$', '') AS value FROM log_lines
