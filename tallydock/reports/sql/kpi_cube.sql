SELECT grouping_level, month, city, category, n AS total_order_lines, total_orders,
    CAST((20000 * n_on_time + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS on_time_pct,
    CAST((20000 * n_in_full + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS in_full_pct,
    CAST((20000 * n_otif + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_pct,
    TRY_CAST((20000 * delivered + sign(delivered) * abs(ordered)) // nullif(2 * ordered, 0) * 0.0001
        AS DECIMAL(10,4)) AS volume_fill_rate
FROM (
    SELECT grouping(month, city, category)::INTEGER AS grouping_level, month, city, category,
        count(*) AS n,
        count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (on_time) AS n_on_time,
        count(*) FILTER (in_full) AS n_in_full,
        count(*) FILTER (otif) AS n_otif,
        (sum(order_qty) * 10000)::HUGEINT AS ordered,
        (sum(delivery_qty) * 10000)::HUGEINT AS delivered
    FROM clean_lines AS l
    LEFT JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
    LEFT JOIN products AS p ON p.product_id = trim(l.product_id, ' ')
    GROUP BY CUBE (month, city, category)
)
WHERE n > 0
