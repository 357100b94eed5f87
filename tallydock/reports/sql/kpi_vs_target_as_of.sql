SELECT *, otif_pct >= otif_target AS meet_otif
FROM (
    SELECT s.month, s.customer_id, s.otif_pct,
        CASE WHEN c.loaded_at IS NULL THEN s.otif_target ELSE c.otif_target END AS otif_target,
        CASE WHEN c.loaded_at IS NOT NULL THEN 'change' WHEN has_targets THEN 'base' ELSE 'none' END AS target_source,
        c.loaded_at AS changed_at
    FROM standings AS s
    LEFT JOIN target_changes AS c ON c.customer_id = trim(s.customer_id, ' ') AND c.loaded_at < s.month
    WHERE s.month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.month, s.customer_id ORDER BY c.change_number DESC) = 1
)
