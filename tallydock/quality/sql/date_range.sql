SELECT 'fact_order_line' AS table_name, count(*) AS n_rows,
    min(order_placement_date) AS first_date, max(order_placement_date) AS last_date
FROM clean_lines
UNION ALL SELECT 'fact_aggregate', count(*), min(order_placement_date), max(order_placement_date) FROM clean_orders
UNION ALL SELECT 'hosted_order_line', count(*), min(order_placement_date), max(order_placement_date) FROM hosted_lines
