SELECT upload_id, feed,
    record['order_id'] AS order_id,
    record['customer_id'] AS customer_id,
    record['product_id'] AS product_id,
    record['order_placement_date'] AS order_placement_date,
    record['agreed_delivery_date'] AS agreed_delivery_date,
    record['actual_delivery_date'] AS actual_delivery_date,
    record['order_qty'] AS order_qty,
    record['delivery_qty'] AS delivery_qty,
    record['on_time'] AS on_time,
    record['in_full'] AS in_full,
    record['otif'] AS otif
FROM upload_records
WHERE feed IN ('order_lines', 'orders')
