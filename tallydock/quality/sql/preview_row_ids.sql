-- Which rows the previews show. The layout of their JSON is open.
SELECT *
FROM (
    SELECT 'dim_customers' AS table_name, row_number() OVER (ORDER BY customer_id)::INTEGER AS row_position,
        customer_id::VARCHAR AS row_id
    FROM customers
    UNION ALL SELECT 'dim_products', row_number() OVER (ORDER BY product_id)::INTEGER, product_id FROM products
    UNION ALL SELECT 'dim_targets_orders', row_number() OVER (ORDER BY customer_id)::INTEGER, customer_id FROM targets
    UNION ALL SELECT 'fact_aggregate', row_number() OVER (ORDER BY order_id)::INTEGER, order_id FROM clean_orders
    UNION ALL
    SELECT 'hosted_order_line', row_number() OVER (ORDER BY order_line_id)::INTEGER, order_line_id::VARCHAR
    FROM hosted_order_line
)
WHERE row_position <= 5
