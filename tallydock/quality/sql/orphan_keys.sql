WITH ids AS (
    SELECT trim(customer_id, ' ') AS customer, trim(product_id, ' ') AS product, order_placement_date AS placed
    FROM clean_lines
)
SELECT dim_name, key_value, count(*) AS n_lines, min(placed) AS first_date, max(placed) AS last_date
FROM (
    SELECT 'dim_customers' AS dim_name, customer AS key_value, placed
    FROM ids ANTI JOIN customers ON customer = customer_id::VARCHAR
    UNION ALL SELECT 'dim_targets_orders', customer, placed FROM ids ANTI JOIN targets ON customer = customer_id
    UNION ALL SELECT 'dim_products', product, placed FROM ids ANTI JOIN products ON product = product_id
)
GROUP BY ALL
