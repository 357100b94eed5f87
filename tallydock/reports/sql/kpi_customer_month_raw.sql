SELECT month, customer_id, total_order_lines, total_orders,
    n_in_full / total_order_lines AS line_fill_rate,
    (delivered / 10000) / nullif(ordered / 10000, 0) AS volume_fill_rate,
    n_on_time / total_order_lines AS on_time_pct,
    n_otif / total_order_lines AS otif_pct
FROM monthly_kpis
