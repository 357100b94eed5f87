WITH latest AS (
    SELECT customer_id, ontime_target, infull_target, otif_target
    FROM (SELECT *, 0 AS change_number FROM targets UNION ALL BY NAME SELECT * FROM target_changes)
    QUALIFY change_number = max(change_number) OVER (PARTITION BY customer_id)
)
SELECT latest.*,
    CASE WHEN base.customer_id IS NULL THEN 'inserted'
        WHEN latest.ontime_target IS DISTINCT FROM base.ontime_target
            OR latest.infull_target IS DISTINCT FROM base.infull_target
            OR latest.otif_target IS DISTINCT FROM base.otif_target THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM latest
LEFT JOIN targets AS base ON base.customer_id = latest.customer_id
