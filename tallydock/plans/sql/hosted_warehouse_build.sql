SELECT 'dim_customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_targets_orders', count(*) FROM targets
UNION ALL SELECT 'fact_order_line', count(*) FROM hosted_lines
UNION ALL SELECT 'v_kpi_customer_month', count(*) FROM hosted_kpis
UNION ALL
SELECT 'customer_report', count(*) FROM customers WHERE customer_id::VARCHAR IN (SELECT customer_id FROM hosted_lines)
UNION ALL
SELECT 'product_report', count(*)
FROM (
    SELECT DISTINCT product_name, category
    FROM products
    WHERE product_id IN (SELECT trim(product_id, ' ') FROM hosted_lines)
)
