SELECT month, customer_id, currency,
    round(coalesce(sum(order_qty * price), 0), 4)::DECIMAL(28,4) AS ordered_value,
    round(coalesce(sum(greatest(order_qty - delivery_qty, 0) * price), 0), 4)::DECIMAL(28,4) AS short_value,
    round(coalesce(sum(delivery_qty * price) FILTER (NOT on_time), 0), 4)::DECIMAL(28,4) AS late_value,
    count(*) FILTER (price IS NULL) AS unpriced_lines
FROM (
    SELECT month, c.customer_id, currency, order_qty, delivery_qty, on_time,
        CAST(CASE currency WHEN 'INR' THEN price_inr WHEN 'USD' THEN price_usd END AS DECIMAL(19,4)) AS price
    FROM clean_lines AS l
    JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
    LEFT JOIN products AS p ON p.product_id = trim(l.product_id, ' ')
)
GROUP BY ALL
