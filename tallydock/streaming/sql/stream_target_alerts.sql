SELECT month, customer_id, loaded_at AS alerted_at, n AS lines_at_alert, otif_at_alert, otif_target
FROM (
    SELECT month, t.customer_id, loaded_at, otif_target,
        count(*) OVER so_far AS n,
        CAST((20000 * count(nullif(otif, false)) OVER so_far + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_at_alert
    FROM clean_lines AS l
    JOIN targets AS t ON t.customer_id = trim(l.customer_id, ' ')
    WHERE month IS NOT NULL
    WINDOW so_far AS (PARTITION BY month, t.customer_id ORDER BY loaded_at RANGE UNBOUNDED PRECEDING)
)
WHERE n >= 10 AND otif_at_alert < otif_target
QUALIFY row_number() OVER (PARTITION BY month, customer_id ORDER BY loaded_at) = 1
