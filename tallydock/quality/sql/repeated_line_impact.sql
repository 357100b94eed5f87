SELECT month,
    count(*) AS all_lines,
    count(*) FILTER (is_first) AS distinct_lines,
    (sum(delivery_qty) - sum(delivery_qty) FILTER (is_first))::DECIMAL(28,4) AS surplus_delivery_qty,
    CAST((20000 * count(*) FILTER (otif) + all_lines) // (2 * all_lines) * 0.0001 AS DECIMAL(10,4)) AS otif_all,
    CAST((20000 * count(*) FILTER (otif AND is_first) + distinct_lines) // (2 * distinct_lines) * 0.0001
        AS DECIMAL(10,4)) AS otif_distinct
FROM (
    SELECT *,
        1 = row_number() OVER (
            PARTITION BY order_id, customer_id, product_id, order_placement_date, agreed_delivery_date,
                actual_delivery_date, order_qty, delivery_qty
        ) AS is_first
    FROM clean_lines
)
GROUP BY month
