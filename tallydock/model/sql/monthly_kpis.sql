-- Tallies and four-decimal rates of the clean lines. Rates use whole numbers, so that ties are decided exactly.
SELECT month, customer_id,
    count(*) AS total_order_lines,
    count(DISTINCT order_id) AS total_orders,
    count(*) FILTER (on_time) AS n_on_time,
    count(*) FILTER (in_full) AS n_in_full,
    count(*) FILTER (otif) AS n_otif,
    (sum(order_qty) * 10000)::HUGEINT AS ordered,
    (sum(delivery_qty) * 10000)::HUGEINT AS delivered,
    TRY_CAST((20000 * delivered + sign(delivered) * abs(ordered)) // nullif(2 * ordered, 0) * 0.0001
        AS DECIMAL(10,4)) AS volume_fill_rate,
    CAST((20000 * n_on_time + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS on_time_pct,
    CAST((20000 * n_in_full + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS in_full_pct,
    CAST((20000 * n_otif + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS otif_pct
FROM clean_lines
GROUP BY month, customer_id
