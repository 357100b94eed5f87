SELECT l.customer_id, customer_name,
    count(DISTINCT order_id) AS total_orders,
    TRY_CAST(sum(delivery_qty) AS DECIMAL(28,4)) AS total_delivery_qty
FROM customers AS known
JOIN hosted_lines AS l ON l.customer_id = known.customer_id::VARCHAR
GROUP BY ALL
