SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY deficit DESC, customer_id)::INTEGER AS row_position,
    customer_id, customer_name, total_order_lines, otif_pct,
    TRY_CAST(deficit AS DECIMAL(18,6)) AS otif_deficit,
    CASE sign(n_on_time - n_in_full) WHEN -1 THEN 'late' WHEN 1 THEN 'short' ELSE 'both' END AS main_cause
FROM (SELECT *, otif_target * total_order_lines - n_otif AS deficit FROM standings)
WHERE month IS NOT NULL AND deficit > 0
QUALIFY row_position <= 10
