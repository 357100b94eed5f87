WITH counted AS (
    SELECT upload_id, count(*) AS n_lines, count(*) FILTER (len(fields) = len(header)) AS n_good
    FROM upload_files
    JOIN upload_lines USING (upload_id)
    WHERE status = 'accepted' AND line_number > 1
    GROUP BY upload_id
)
SELECT upload_id, status, header_feed,
    coalesce(n_good, 0) AS good_lines,
    coalesce(n_lines - n_good, 0) AS broken_lines,
    CASE WHEN content IS NOT NULL THEN nullif(min(upload_id) OVER (PARTITION BY feed, content), upload_id) END
        AS repeat_of
FROM upload_files
LEFT JOIN counted USING (upload_id)
