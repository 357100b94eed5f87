SELECT month, customer_id, n AS lines_at_close,
    CASE WHEN n > 0 THEN CAST((20000 * hits + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) END AS otif_at_close,
    lines_final,
    CAST((20000 * hits_final + lines_final) // (2 * lines_final) * 0.0001 AS DECIMAL(10,4)) AS otif_final,
    (otif_final - otif_at_close)::DECIMAL(10,4) AS otif_change,
    last_loaded_at
FROM (
    SELECT month, customer_id,
        count(*) FILTER (NOT late) AS n,
        count(*) FILTER (NOT late AND otif) AS hits,
        count(*) AS lines_final,
        count(*) FILTER (otif) AS hits_final,
        max(loaded_at) AS last_loaded_at
    FROM (SELECT *, loaded_at >= month + INTERVAL 1 MONTH + INTERVAL 9 DAYS AS late FROM clean_lines)
    GROUP BY month, customer_id
    HAVING bool_or(late)
)
