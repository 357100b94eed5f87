SELECT month, customer_id, total_order_lines,
    (on_time_pct - ontime_target)::DECIMAL(18,6) AS on_time_gap,
    (in_full_pct - infull_target)::DECIMAL(18,6) AS in_full_gap,
    (otif_pct - otif_target)::DECIMAL(18,6) AS otif_gap,
    CASE WHEN otif_target IS NOT NULL THEN greatest(ceil(otif_target * total_order_lines)::BIGINT - n_otif, 0) END
        AS otif_lines_needed
FROM standings
WHERE has_targets
