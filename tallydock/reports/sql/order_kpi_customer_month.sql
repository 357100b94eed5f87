SELECT date_trunc('month', order_placement_date)::DATE AS month, customer_id,
    count(*) AS total_orders,
    CAST((20000 * count(*) FILTER (on_time) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS on_time_pct,
    CAST((20000 * count(*) FILTER (in_full) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS in_full_pct,
    CAST((20000 * count(*) FILTER (otif) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS otif_pct
FROM clean_orders
GROUP BY ALL
