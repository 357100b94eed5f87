SELECT 'dim_customers' AS table_name, count(*) AS n_rows, NULL::DATE AS first_date, NULL::DATE AS last_date
FROM customers
UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM products
UNION ALL SELECT 'dim_targets_orders', count(*), NULL, NULL FROM targets
UNION ALL SELECT 'fact_order_line', count(*), min(order_placement_date), max(order_placement_date) FROM clean_lines
UNION ALL SELECT 'fact_aggregate', count(*), min(order_placement_date), max(order_placement_date) FROM clean_orders
UNION ALL SELECT 'v_kpi_customer_month', count(*), min(month), max(month) FROM monthly_kpis
UNION ALL SELECT 'v_kpi_vs_target', count(*), min(month), max(month) FROM standings
