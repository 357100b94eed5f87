SELECT month, product_id, category, n AS total_order_lines, line_fill_rate,
    TRY_CAST((20000 * delivered + sign(delivered) * abs(ordered)) // nullif(2 * ordered, 0) * 0.0001
        AS DECIMAL(10,4)) AS volume_fill_rate,
    customers_shorted,
    rank() OVER (PARTITION BY month, category ORDER BY line_fill_rate)::INTEGER AS rank_in_category
FROM (
    SELECT month, p.product_id, category, count(*) AS n,
        CAST((20000 * count(*) FILTER (in_full) + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS line_fill_rate,
        (sum(order_qty) * 10000)::HUGEINT AS ordered,
        (sum(delivery_qty) * 10000)::HUGEINT AS delivered,
        count(DISTINCT trim(customer_id, ' ')) FILTER (NOT in_full) AS customers_shorted
    FROM clean_lines AS l
    JOIN products AS p ON p.product_id = trim(l.product_id, ' ')
    WHERE month IS NOT NULL
    GROUP BY month, p.product_id, category
)
