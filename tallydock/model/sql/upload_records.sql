-- The well-formed data lines of accepted files, each as a map from header name to value.
SELECT upload_id, feed, uploaded_at, CASE WHEN len(fields) = len(header) THEN map(header, fields) END AS record
FROM (SELECT * FROM upload_files WHERE status = 'accepted')
JOIN upload_lines USING (upload_id)
WHERE line_number > 1 AND len(fields) = len(header)
