-- The staging table that the order-line uploads amount to when each distinct file is taken once.
SELECT record['order_id'] AS order_id,
    record['customer_id'] AS customer_id,
    record['product_id'] AS product_id,
    record['order_placement_date'] AS order_placement_date,
    record['agreed_delivery_date'] AS agreed_delivery_date,
    record['actual_delivery_date'] AS actual_delivery_date,
    record['order_qty'] AS order_qty,
    record['delivery_qty'] AS delivery_qty,
    uploaded_at AS loaded_at
FROM upload_records
WHERE upload_id IN (SELECT min(upload_id) FROM csv_uploads WHERE feed = 'order_lines' GROUP BY content)
