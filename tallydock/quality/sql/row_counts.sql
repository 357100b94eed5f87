SELECT 'stg_fact_order_line' AS table_name, count(*) AS n_rows FROM stg_fact_order_line
UNION ALL SELECT 'stg_fact_aggregate', count(*) FROM stg_fact_aggregate
UNION ALL SELECT 'stg_dim_customers', count(*) FROM stg_dim_customers
UNION ALL SELECT 'stg_dim_products', count(*) FROM stg_dim_products
UNION ALL SELECT 'stg_dim_targets_orders', count(*) FROM stg_dim_targets_orders
UNION ALL SELECT 'stg_target_changes', count(*) FROM stg_target_changes
UNION ALL SELECT 'hosted_order_line', count(*) FROM hosted_order_line
UNION ALL SELECT 'csv_uploads', count(*) FROM csv_uploads
