SELECT row_number() OVER (ORDER BY month DESC NULLS FIRST, customer_id NULLS LAST)::INTEGER AS row_position,
    month, customer_id, customer_name, total_order_lines,
    TRY_CAST(round(otif_pct, 3) AS DECIMAL(10,3)) AS otif_pct,
    TRY_CAST(round(otif_target, 3) AS DECIMAL(10,3)) AS otif_target,
    meet_otif
FROM standings
QUALIFY row_position <= 20
