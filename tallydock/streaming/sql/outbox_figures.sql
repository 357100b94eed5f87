-- The outbox without the wording of its messages.
SELECT month, c.customer_id, customer_name,
    count(*) AS total_order_lines,
    CAST((20000 * count(*) FILTER (otif) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS otif_pct,
    otif_target,
    otif_pct >= otif_target AS meet_otif
FROM (SELECT *, month + INTERVAL 1 MONTH + INTERVAL 9 DAYS AS closes_at FROM clean_lines) AS l
JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
LEFT JOIN targets AS t ON t.customer_id = trim(l.customer_id, ' ')
WHERE loaded_at < closes_at AND closes_at <= (SELECT max(loaded_at) FROM stg_fact_order_line)
GROUP BY month, c.customer_id, customer_name, otif_target
