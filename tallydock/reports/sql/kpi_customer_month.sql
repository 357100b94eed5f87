SELECT month, customer_id, total_order_lines, total_orders,
    in_full_pct AS line_fill_rate, volume_fill_rate, on_time_pct, in_full_pct, otif_pct
FROM monthly_kpis
