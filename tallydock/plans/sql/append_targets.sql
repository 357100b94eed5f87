SELECT *, false AS appended FROM targets
UNION ALL
SELECT customer_id, ontime_target, infull_target, otif_target, true
FROM target_changes
WHERE change_number = 1 AND customer_id NOT IN (SELECT customer_id FROM targets)
