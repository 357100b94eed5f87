-- The staged lines that are complete and readable, typed, with their flags and placement month.
SELECT *,
    actual_delivery_date <= agreed_delivery_date AS on_time,
    delivery_qty >= order_qty AS in_full,
    on_time AND in_full AS otif,
    date_trunc('month', order_placement_date)::DATE AS month
FROM (
    SELECT order_id, customer_id, product_id,
        try_strptime(order_placement_date, '%d-%m-%Y')::DATE AS order_placement_date,
        try_strptime(agreed_delivery_date, '%d-%m-%Y')::DATE AS agreed_delivery_date,
        try_strptime(actual_delivery_date, '%d-%m-%Y')::DATE AS actual_delivery_date,
        TRY_CAST(order_qty AS DECIMAL(18,4)) AS order_qty,
        TRY_CAST(delivery_qty AS DECIMAL(18,4)) AS delivery_qty,
        loaded_at
    FROM judged_lines
    WHERE verdict = 'clean'
)
