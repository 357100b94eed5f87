-- The monthly KPIs of the hosted lines, going by their stored flags.
SELECT month, customer_id, n AS total_order_lines, total_orders,
    CAST((20000 * n_in_full + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS line_fill_rate,
    TRY_CAST((20000 * delivered + sign(delivered) * abs(ordered)) // nullif(2 * ordered, 0) * 0.0001
        AS DECIMAL(10,4)) AS volume_fill_rate,
    CAST((20000 * n_on_time + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS on_time_pct,
    line_fill_rate AS in_full_pct,
    CAST((20000 * n_otif + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_pct
FROM (
    SELECT month, customer_id, count(*) AS n, count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (on_time) AS n_on_time,
        count(*) FILTER (in_full) AS n_in_full,
        count(*) FILTER (otif) AS n_otif,
        (sum(order_qty) * 10000)::HUGEINT AS ordered,
        (sum(delivery_qty) * 10000)::HUGEINT AS delivered
    FROM hosted_lines
    GROUP BY month, customer_id
)
