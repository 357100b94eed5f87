SELECT report.order_id, reported_at,
    count(l.order_id) AS matched_lines,
    count(*) FILTER (otif) AS otif_lines,
    min(l.loaded_at) AS first_line_at
FROM (SELECT DISTINCT order_id, loaded_at AS reported_at FROM stg_fact_aggregate WHERE order_id IS NOT NULL) AS report
LEFT JOIN clean_lines AS l ON l.order_id = report.order_id
    AND l.loaded_at BETWEEN reported_at - INTERVAL 48 HOURS AND reported_at + INTERVAL 48 HOURS
GROUP BY ALL
