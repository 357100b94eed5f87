SELECT order_id, product_id, customer_id, order_placement_date, agreed_delivery_date, actual_delivery_date,
    order_qty, delivery_qty, otif, loaded_at,
    count(*) OVER (PARTITION BY order_id, product_id) AS versions
FROM clean_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY loaded_at DESC, customer_id, order_placement_date, agreed_delivery_date, actual_delivery_date,
        order_qty, delivery_qty
)
