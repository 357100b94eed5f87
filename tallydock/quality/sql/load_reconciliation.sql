WITH counted (table_name, staged, present, usable, of_kept_keys, loaded) AS (
    SELECT 'stg_fact_order_line', count(*), count(*) FILTER (verdict <> 'dropped'),
        count(*) FILTER (verdict = 'clean') AS clean, clean, clean
    FROM judged_lines
    UNION ALL
    SELECT 'stg_fact_aggregate', count(*), count(order_id), (SELECT count(*) FROM usable_reports),
        (SELECT count(*) FROM usable_reports), (SELECT count(*) FROM clean_orders)
    FROM stg_fact_aggregate
    UNION ALL
    SELECT 'stg_dim_customers', count(*), count(customer_id), (SELECT count(*) FROM usable_customers),
        (SELECT count(*) FROM usable_customers JOIN customers USING (customer_id)), (SELECT count(*) FROM customers)
    FROM stg_dim_customers
    UNION ALL
    SELECT 'stg_dim_products', count(*), count(product_id), (SELECT count(*) FROM usable_products),
        (SELECT count(*) FROM usable_products JOIN products USING (product_id)), (SELECT count(*) FROM products)
    FROM stg_dim_products
    UNION ALL
    SELECT 'stg_dim_targets_orders', count(*), count(customer_id), (SELECT count(*) FROM usable_targets),
        (SELECT count(*) FROM usable_targets JOIN targets USING (customer_id)), (SELECT count(*) FROM targets)
    FROM stg_dim_targets_orders
)
SELECT table_name, staged, staged - present AS dropped, present - usable AS rejected,
    usable - of_kept_keys AS clashing, of_kept_keys - loaded AS merged, loaded
FROM counted
