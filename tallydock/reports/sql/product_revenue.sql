SELECT product_name, category, count(order_id) AS total_orders,
    TRY_CAST(round(sum(COLUMNS('^total_.*')), 4) AS DECIMAL(28,4)) AS "\0"
FROM (
    SELECT product_name, category, order_id,
        delivery_qty::DECIMAL(20,4) AS total_quantity_sold,
        total_quantity_sold * COLUMNS('price_(.*)') AS "total_revenue_\1"
    FROM hosted_lines
    JOIN products USING (product_id)
)
GROUP BY product_name, category
