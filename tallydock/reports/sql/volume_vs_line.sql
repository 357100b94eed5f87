SELECT kpi.month, kpi.customer_id, in_full_pct AS line_fill_rate, volume_fill_rate,
    TRY_CAST(volume_fill_rate - in_full_pct AS DECIMAL(10,4)) AS fill_difference, short_qty, over_qty
FROM monthly_kpis AS kpi
JOIN (
    SELECT month, customer_id,
        sum(greatest(order_qty - delivery_qty, 0))::DECIMAL(28,4) AS short_qty,
        sum(greatest(delivery_qty - order_qty, 0))::DECIMAL(28,4) AS over_qty
    FROM clean_lines
    GROUP BY ALL
) AS gaps ON gaps.month IS NOT DISTINCT FROM kpi.month AND gaps.customer_id IS NOT DISTINCT FROM kpi.customer_id
