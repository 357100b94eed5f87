-- The monthly KPIs with the name and targets found by trimmed customer id.
SELECT kpi.*, c.customer_name, t.ontime_target, t.infull_target, t.otif_target,
    t.customer_id IS NOT NULL AS has_targets,
    on_time_pct >= ontime_target AS meet_on_time,
    in_full_pct >= infull_target AS meet_in_full,
    otif_pct >= otif_target AS meet_otif
FROM monthly_kpis AS kpi
LEFT JOIN customers AS c ON c.customer_id::VARCHAR = trim(kpi.customer_id, ' ')
LEFT JOIN targets AS t ON t.customer_id = trim(kpi.customer_id, ' ')
